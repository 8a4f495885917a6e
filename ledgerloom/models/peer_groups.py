"""Find and cluster companies with similar gross, net and cash margins."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.ratios import MARGINS
from ledgerloom.operators.fundamentals import margin_profiles
from ledgerloom.operators.neighbours import nearest_neighbours
from ledgerloom.scratch import checkpoint


def find_similar_companies(core: DataFrame, n_peers: int = 5) -> DataFrame:
    """Return each company's exact nearest neighbours across the whole market."""
    return nearest_neighbours(
        checkpoint(margin_profiles(core)), "company_id", MARGINS, n_peers
    )


def cluster_company_profiles(
    core: DataFrame, n_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each company's margins and its k-means ``cluster_id``."""
    profiles = checkpoint(margin_profiles(core))
    if profiles.isEmpty():
        return profiles.withColumn("cluster_id", F.lit(0))
    features = profiles.withColumn("features", array_to_vector(F.array(*MARGINS)))
    k_means = KMeans(
        k=n_clusters, seed=seed, maxIter=100, tol=1e-3, predictionCol="cluster_id"
    )
    return k_means.fit(features).transform(features).drop("features")
