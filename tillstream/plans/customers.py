"""Loyalty card analytics: RFM scores, cohort retention, distinct card counts and households."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    datediff,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    nullif,
    trunc,
    unix_date,
    when,
)

from tillstream.functions.nulls import all_not_null
from tillstream.functions.numbers import cents, total
from tillstream.operators.graphs import connected_components
from tillstream.operators.joins import join_lookup
from tillstream.operators.running import with_running_aggregates
from tillstream.operators.sketches import distinct_sketch
from tillstream.registry import query
from tillstream.sinks.files import write_table
from tillstream.sources.invoices import (
    read_current_invoices,
    sale_day,
    explode_sold_items,
)
from tillstream.sources.tables import read_table
from tillstream.workspace import materialize, new_path

CARD = "customer_card_no"


def rfm_scores(invoices: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Score each card from 1 to ``num_buckets`` on recency, frequency and monetary value.

    A score is ``1 + floor(num_buckets * k / n)``, where k of the n cards have a strictly lower
    value, so ties get the same score. Exact quantile boundaries are computed from cumulative
    counts, which avoids a global sort of the cards.
    """
    cards = materialize(
        invoices.where(all_not_null(CARD, "created_time"))
        .groupBy(CARD)
        .agg(
            F.max(sale_day()).alias("last_day"),
            count("*").alias("invoices"),
            total(cents(col("total_amount"))).alias("spend_cents"),
        )
    )
    measures = {
        "r_score": unix_date("last_day").cast("bigint"),
        "f_score": col("invoices"),
        "m_score": col("spend_cents"),
    }
    histogram = (
        cards.withColumns(measures)
        .unpivot([], list(measures), "score", "value")
        .groupBy("score", "value")
        .count()
    )
    cumulative = with_running_aggregates(
        histogram, ["score"], ["value"], {"upto": (F.sum, col("count"))}
    )

    # A card's score increases by one for each quantile boundary that its value strictly exceeds.
    card_count = cards.count()
    quantile_exprs = [
        F.min(when(col("upto") * num_buckets >= bucket * card_count, col("value")))
        for bucket in range(1, num_buckets)
    ]
    bounds = dict(
        cumulative.groupBy("score").agg(array(*quantile_exprs)).take(len(measures))
    )

    def compute_score(name: str) -> Column:
        exceeded_flags = [
            (measures[name] > bound).cast("int") for bound in bounds.get(name, [])
        ]
        return sum(exceeded_flags, lit(1))

    return cards.withColumns({name: compute_score(name) for name in measures})


def cohort_retention(invoices: DataFrame) -> DataFrame:
    """Compute weekly active cards and retention, with cohorts defined by week of first purchase."""
    visits = (
        invoices.where(all_not_null(CARD) & (col("created_time") > 0))
        .select(CARD, trunc(sale_day(), "week").alias("week"))
        .distinct()
        .withColumn("cohort_week", F.min("week").over(Window.partitionBy(CARD)))
    )
    weeks_since = (datediff("week", "cohort_week") / 7).cast("int")
    return (
        visits.groupBy("cohort_week", weeks_since.alias("weeks_since"))
        .agg(count("*").alias("active_cards"))
        .withColumn(
            "cohort_cards",
            F.max("active_cards").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", col("active_cards") / col("cohort_cards"))
    )


def cards_per_item(invoices: DataFrame) -> DataFrame:
    """Return the exact line item count and approximate distinct card count for each item."""
    approx_card_count = hll_sketch_estimate(distinct_sketch(CARD))
    return (
        explode_sold_items(invoices, [CARD])
        .groupBy("item_code")
        .agg(count("*").alias("line_items"), approx_card_count.alias("cards"))
    )


def daily_card_sketches(invoices: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog ``sketch`` (at most 16 KiB) of the cards per store and day."""
    return (
        invoices.where(all_not_null("store_id", CARD, "created_time"))
        .groupBy("store_id", sale_day())
        .agg(distinct_sketch(CARD).alias("sketch"))
    )


def active_cards(
    sketches: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Estimate distinct cards per store and day over trailing windows by merging daily sketches."""
    store_window = Window.partitionBy("store_id").orderBy(unix_date("sale_day"))

    def estimate_rolling_count(days: int) -> Column:
        merged = hll_union_agg("sketch").over(store_window.rangeBetween(1 - days, 0))
        return hll_sketch_estimate(merged).alias(f"cards_{days}d")

    return sketches.select(
        "store_id", "sale_day", *map(estimate_rolling_count, window_days)
    )


def group_households(invoices: DataFrame) -> DataFrame:
    """Group cards into households using connected components over delivery contact numbers.

    The household ID is its lowest card number. Each card is linked only to the lowest card sharing
    a contact number, so a widely shared number produces one edge per card rather than per pair.
    """
    contact = nullif(col("delivery_address.contact_number"), lit("")).alias("contact")
    card_contacts = materialize(
        invoices.where(all_not_null(CARD)).select(CARD, contact).distinct()
    )
    non_null_contacts = card_contacts.where(all_not_null("contact"))
    shared_contacts = (
        non_null_contacts.groupBy("contact")
        .agg(F.min(CARD).alias("target"), count("*").alias("cards"))
        .where(col("cards") > 1)
    )
    edges = join_lookup(
        non_null_contacts, shared_contacts, ["contact"], [CARD]
    ).withColumnRenamed(CARD, "source")
    members = materialize(connected_components(edges).withColumnRenamed("node", CARD))

    households = members.groupBy("component").agg(
        F.min(CARD).alias("household_id"), count("*").alias("household_cards")
    )
    household_members = join_lookup(members, households, ["component"], [CARD])
    return (
        card_contacts.select(CARD)
        .distinct()
        .join(household_members, CARD, "left")
        .select(
            CARD,
            coalesce("household_id", CARD).alias("household_id"),
            coalesce("household_cards", lit(1)).alias("household_cards"),
        )
    )


@query
def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each card from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return rfm_scores(read_current_invoices(spark, data_dir))


@query
def card_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly card retention by first-purchase cohort."""
    return cohort_retention(read_current_invoices(spark, data_dir))


@query
def distinct_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct cards that bought each item."""
    return cards_per_item(read_table(spark, data_dir, "invoices"))


@query
def rolling_active_cards_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a card sketch per store and day, and estimate rolling 1, 7 and 28 day active cards."""
    sketches = daily_card_sketches(read_table(spark, data_dir, "invoices"))
    return active_cards(write_table(sketches, new_path(spark, "card-sketches")))


@query
def card_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each card to a household based on shared delivery contact numbers."""
    return group_households(read_table(spark, data_dir, "invoices"))
