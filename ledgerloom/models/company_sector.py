"""Predict a company's sector from its financial ratios with Gaussian naive Bayes.

The model uses plain aggregations rather than MLlib because many companies have missing values:
here a missing ratio is omitted from the likelihood instead of being imputed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.models.holdout import assign_split
from ledgerloom.operators.joins import salted_lookup
from ledgerloom.schemas import ANNUAL
from ledgerloom.scratch import checkpoint

# Line items whose ratio to sales varies multiplicatively and is therefore log-transformed.
_SCALED_LINES = (
    "capital_expenditures",
    "cash_and_equivalents",
    "current_assets",
    "current_liabilities",
    "long_term_debt",
)

# Pseudo-count, in companies, for shrinking a sector's variance towards the pooled variance.
_PRIOR_COMPANIES = 5


def predict_company_sector(
    companies: DataFrame, core: DataFrame, sectors_per_block: int = 256
) -> DataFrame:
    """Return a ``predicted_sector_id`` for every company that has an annual statement with sales.

    A company is scored against about ``sectors_per_block`` sectors at a time, so row size does not
    grow with the number of sectors. Ties go to the highest sector id.
    """
    ratios = _sales_ratios()
    annual = core.dropna(subset="period_ending").filter(
        (F.col("duration") == ANNUAL) & (F.col("sales") > 0)
    )
    profiles = annual.groupBy("company_id").agg(
        F.array(*map(F.avg, ratios)).alias("profile")
    )
    split = assign_split(F.col("sector_id").isNotNull(), F.col("company_id")).alias(
        "split"
    )
    examples = checkpoint(
        companies.join(profiles, "company_id").select(
            "company_id", "sector_id", split, "profile"
        )
    )

    def log_likelihood(value: Column, stats: Column) -> Column:
        mean, variance = stats["mean"], stats["variance"]
        log_density = -(F.pow(value - mean, 2) / variance + F.log(variance)) / 2
        return F.coalesce(log_density, F.lit(0.0))

    def score_sector(sector: Column) -> Column:
        terms = F.zip_with("profile", sector["ratios"], log_likelihood)
        total = F.aggregate(
            terms, F.log(sector["n_companies"]), lambda acc, term: acc + term
        )
        return F.struct(total.alias("score"), sector["sector_id"].alias("sector_id"))

    training = examples.filter(F.col("split") == "train")
    n_blocks = 1 + training.select("sector_id").distinct().count() // sectors_per_block
    blocks = (
        _fit(training)
        .groupBy(F.pmod(F.xxhash64("sector_id"), F.lit(n_blocks)).alias("block"))
        .agg(
            F.collect_list(F.struct("sector_id", "n_companies", "ratios")).alias(
                "sectors"
            )
        )
    )
    probes = examples.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )
    # Score before the groupBy; its sort would otherwise hold a copy of the block in every row.
    best = F.array_max(F.transform("sectors", score_sector)).alias("best")
    return (
        salted_lookup(probes, blocks, ["block"], ["company_id"])
        .select("company_id", "sector_id", "split", best)
        .groupBy("company_id", "sector_id", "split")
        .agg(F.max("best")["sector_id"].alias("predicted_sector_id"))
    )


def _sales_ratios() -> list[Column]:
    """Return ratio-to-sales features, which are unaffected by a wrong unit multiplier."""

    def ratio_to_sales(amount: Column) -> Column:
        return amount / F.col("sales")

    return [
        F.tanh(ratio_to_sales(F.col("cost_of_goods_sold"))),
        F.tanh(ratio_to_sales(F.col("net_income"))),
        F.tanh(ratio_to_sales(F.col("operating_cash_flow") - F.col("net_income"))),
        *(
            F.log(ratio_to_sales(F.abs(line_item)) + 0.01)
            for line_item in _SCALED_LINES
        ),
    ]


def _fit(training: DataFrame) -> DataFrame:
    """Compute each sector's company count and the mean and variance of each ratio."""
    moments = (
        training.select("sector_id", F.posexplode("profile").alias("ratio", "value"))
        .groupBy("sector_id", "ratio")
        .agg(
            F.count("*").alias("n_companies"),
            F.count("value").alias("n"),
            F.avg("value").alias("mean"),
            F.zeroifnull(F.var_pop("value") * F.count("value")).alias("scatter"),
        )
    )
    pooled = moments.groupBy("ratio").agg(
        F.avg("mean").alias("usual_mean"),
        (F.try_divide(F.sum("scatter"), F.sum("n")) + 1e-4).alias("usual_variance"),
    )
    variance = (F.col("scatter") + _PRIOR_COMPANIES * F.col("usual_variance")) / (
        F.col("n") + _PRIOR_COMPANIES
    )
    stats = F.struct(
        "ratio",
        F.coalesce("mean", "usual_mean").alias("mean"),
        variance.alias("variance"),
    )
    return (
        moments.join(pooled, "ratio")
        .groupBy("sector_id", "n_companies")
        .agg(F.sort_array(F.collect_list(stats)).alias("ratios"))
    )
