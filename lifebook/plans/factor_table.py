"""From the landing rate tables to the premium factor table and its relatives.

Stages, each a DataFrame and, when published, a session view:

* ``prem_src0`` grid: model points x policy years with the grid constants
* ``prem_src1`` flags: ppp_ and bpp_
* ``prem_src2`` rates: joined to the two rate tables; qx, kx, qx_ci
* ``prem_src3`` net rate: qx_d
* ``prem_src4`` survivorship: lx per model point (the 17-column factor table)

All of it is bounded by the product rules (19,338 rows by default), so the
per-model-point tables built here are what book-sized jobs broadcast.
"""

from __future__ import annotations

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lifebook.assumptions import DEFAULT_PRODUCT, MULTIPLIER, Product
from lifebook.functions.decimals import RATE, TOTAL
from lifebook.operators import grid as G
from lifebook.operators import rates as R
from lifebook.operators import recurrence as REC
from lifebook.sources.delimited import read_tsv, write_tsv
from lifebook.sources.landing import Landing
from lifebook.sources.warehouse import Warehouse, create_if_absent, temp_view

FACTOR_COLUMNS = (
    "age_buy", "nursing_age", "sex", "t_age", "ppp", "bpp", "interest_rate", "sa",
    "policy_year", "age", "ppp_", "bpp_", "qx", "kx", "qx_ci", "qx_d", "lx",
)
STAGE_COLUMNS = (
    "age_buy", "sex", "ppp", "bpp", "policy_year", "age", "ppp_", "bpp_",
    "qx", "kx", "qx_ci", "qx_d",
)
HEALTHY_COLUMNS = (
    "age_buy", "sex", "ppp", "policy_year", "age", "qx_d", "qx_ci", "lx_d", "dx_d", "dx_ci",
)
MP = list(G.MODEL_POINT)


@dataclass
class FactorStages:
    grid: DataFrame
    flags: DataFrame
    rates: DataFrame
    net_rate: DataFrame
    survivorship: DataFrame

    def publish(self, prefix: str = "prem_src") -> None:
        """Expose each stage to SQL as ``<prefix>0`` .. ``<prefix>4``."""
        for i, df in enumerate((self.grid, self.flags, self.rates, self.net_rate, self.survivorship)):
            temp_view(df, f"{prefix}{i}")


def factor_stages(
    spark: SparkSession,
    mortality: DataFrame,
    illness: DataFrame,
    product: Product = DEFAULT_PRODUCT,
    multiplier: Decimal | None = None,
    strict: bool = True,
) -> FactorStages:
    grid = G.projection_grid(spark, product)
    flags = R.period_flags(grid)
    joined = R.rate_table_lookup(flags, mortality, illness, product)
    rated = R.mortality_rate(joined, multiplier, product)
    rated = R.illness_rate(R.illness_death_share(rated, product))
    cols = list(G.GRID_COLUMNS) + ["ppp_", "bpp_", "qx", "kx", "qx_ci"]
    rates = rated.select(*cols)
    net = R.net_mortality_rate(rates, product)
    surv = REC.in_force_survivorship(net, MP, strict=strict).select(*FACTOR_COLUMNS)
    return FactorStages(grid, flags, rates, net, surv)


def stages_from_landing(spark: SparkSession, source_dir: str, product: Product = DEFAULT_PRODUCT,
                        validate: bool = True) -> FactorStages:
    land = Landing(spark, source_dir)
    mort, ill = land.mort_10_13, land.dd_table
    if validate:
        R.require_sound_rate_tables(mort, ill, product)
    return factor_stages(spark, mort, ill, product, strict=validate)


# ---------------------------------------------------------------------------
# Jobs: (spark, source_dir) -> DataFrame


def rate_table_validation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Problems in the life and illness tables; empty when both are sound."""
    land = Landing(spark, source_dir)
    return R.rate_table_problems(land.mort_10_13, land.dd_table)


def decrement_rate_stage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grid rows with flags and the death, illness-share, illness and net death rates.

    This stage joins the rate tables as they are: a missing age drops rows and
    a repeated one repeats them, which ``stage_row_counts`` makes visible.
    """
    stages = stages_from_landing(spark, source_dir, validate=False)
    return stages.net_rate.select(*STAGE_COLUMNS)


def premium_factor_table(spark: SparkSession, source_dir: str, warehouse: str | None = None,
                         product: Product = DEFAULT_PRODUCT) -> DataFrame:
    """The stored 17-column premium factor table with in-force survivorship.

    Validates the rate tables, publishes every stage as a session view, and
    replaces the stored table ``prem_src4``.
    """
    stages = stages_from_landing(spark, source_dir, product)
    stages.publish()
    return Warehouse(spark, warehouse).overwrite(stages.survivorship, "prem_src4")


def healthy_lives(stages: FactorStages) -> DataFrame:
    return REC.healthy_lives_projection(stages.net_rate.select(*STAGE_COLUMNS), MP).select(
        *HEALTHY_COLUMNS
    )


def healthy_lives_table(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """Healthy lives and exits by death and by illness per model point (stored)."""
    stages = stages_from_landing(spark, source_dir)
    return Warehouse(spark, warehouse).overwrite(healthy_lives(stages), "healthy_lives")


def factor_table_create_if_absent(spark: SparkSession, source_dir: str,
                                  table: str = "prem_src_factor", database: str = "lifebook_dw",
                                  warehouse: str | None = None) -> DataFrame:
    """Materialise the factor table in the catalog only when it does not exist."""
    wh = Warehouse(spark, warehouse)
    db = wh.database(database)
    name = f"`{db}`.`{table}`"
    if spark.catalog.tableExists(f"{db}.{table}"):
        return spark.table(name)
    stages = stages_from_landing(spark, source_dir)
    return create_if_absent(stages.survivorship, name)


def factor_table_preview(spark: SparkSession, source_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` factor-table rows in (age_buy, sex, ppp, policy_year) order."""
    stages = stages_from_landing(spark, source_dir)
    return stages.survivorship.orderBy("age_buy", "sex", "ppp", "policy_year").limit(n)


def model_point_spot_check(spark: SparkSession, source_dir: str, age_buy: int = 18,
                           sex: str = "M", ppp: int = 20) -> DataFrame:
    """The whole factor series of one model point (no rows outside the grid)."""
    stages = stages_from_landing(spark, source_dir)
    cond = (F.col("age_buy") == F.lit(int(age_buy))) & (F.col("sex") == F.lit(sex)) & (
        F.col("ppp") == F.lit(int(ppp))
    )
    return stages.survivorship.where(cond)


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows per warehouse stage, for checking a run against the stated sizes."""
    stages = stages_from_landing(spark, source_dir, validate=False)
    named = [
        ("model_points", stages.grid.select(*MP).distinct()),
        ("grid", stages.grid),
        ("flags", stages.flags),
        ("rates", stages.rates),
        ("net_rate", stages.net_rate),
        ("survivorship", stages.survivorship),
    ]
    counts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(name).alias("stage"), "row_count") for name, df in named]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def mortality_multiplier_scenarios(spark: SparkSession, source_dir: str,
                                   multipliers: tuple = ("0.9", "1.0", "1.1")) -> DataFrame:
    """Survivorship of every model point under several mortality multipliers.

    The scenarios become one more series key, so all of them are folded in a
    single pass over the (bounded) grid.
    """
    land = Landing(spark, source_dir)
    mort, ill = land.mort_10_13, land.dd_table
    R.require_sound_rate_tables(mort, ill)
    product = DEFAULT_PRODUCT
    grid = R.period_flags(G.projection_grid(spark, product))
    joined = R.rate_table_lookup(grid, mort, ill, product)
    scen = spark.range(1, numPartitions=1).select(
        F.explode(F.array(*[F.lit(Decimal(str(m))).cast(MULTIPLIER) for m in multipliers]))
        .alias("multiplier")
    )
    rated = joined.crossJoin(F.broadcast(scen))
    rated = R.mortality_rate(rated, F.col("multiplier"), product)
    keys = ["multiplier", *MP]
    lx = REC.in_force_survivorship(rated.select(*keys, "policy_year", "qx"), keys)
    last_year = F.lit(product.maturity_age) - F.col("age_buy")
    return lx.groupBy(*keys).agg(
        F.max(F.when(F.col("policy_year") == last_year, F.col("lx"))).alias("lx_end"),
        F.sum(F.col("lx").cast(TOTAL)).cast(TOTAL).alias("in_force_years"),
    ).select("multiplier", "age_buy", "sex", "ppp", "lx_end", "in_force_years")


def expense_loading(spark: SparkSession, source_dir: str) -> DataFrame:
    """The expense loading of each payment year on every factor-table row.

    r1..r5 in policy years 1..5 and r6_ from year 6, while within the payment
    term (0 after it); null when no loading row has the term.
    """
    land = Landing(spark, source_dir)
    stages = stages_from_landing(spark, source_dir)
    exp = land.pre_add_exp_ratio.select("ppp", "r1", "r2", "r3", "r4", "r5", "r6_")
    joined = stages.survivorship.select(*MP, "policy_year", "ppp_").join(exp, "ppp", "left")
    return joined.select(*MP, "policy_year", "ppp_", loading_column().alias("expense"))


def factor_table_tsv_export(spark: SparkSession, source_dir: str, warehouse: str | None = None) -> DataFrame:
    """The factor table exported as headerless tab-delimited text, read back.

    Decimals are written in plain notation with all 12 places, so the rows
    read back equal the table exactly.  A rerun replaces the folder.
    """
    stages = stages_from_landing(spark, source_dir)
    path = Warehouse(spark, warehouse).path("prem_src4_tsv")
    write_tsv(stages.survivorship, path)
    return read_tsv(spark, path, stages.survivorship.schema, multiline=False)


def loading_column():
    """r1..r5 by policy year, then r6_, gated by ppp_; null without a loading row."""
    y = F.col("policy_year")
    by_year = (
        F.when(y == 1, F.col("r1")).when(y == 2, F.col("r2")).when(y == 3, F.col("r3"))
        .when(y == 4, F.col("r4")).when(y == 5, F.col("r5")).otherwise(F.col("r6_"))
    )
    return F.when(F.col("ppp_") == 1, by_year.cast(RATE)).otherwise(
        F.when(F.col("r1").isNotNull(), F.lit(0).cast(RATE)))


__all__ = [
    "FACTOR_COLUMNS",
    "FactorStages",
    "decrement_rate_stage",
    "expense_loading",
    "factor_stages",
    "factor_table_create_if_absent",
    "factor_table_preview",
    "healthy_lives",
    "healthy_lives_table",
    "model_point_spot_check",
    "mortality_multiplier_scenarios",
    "premium_factor_table",
    "rate_table_validation",
    "stage_row_counts",
    "stages_from_landing",
]
