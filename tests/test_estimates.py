"""Test that sketches and samples stay within their stated error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql.functions import col, hll_sketch_estimate, length, unix_date, when

from tests.comparison import fetch_sql_rows
from tillstream.operators.sketches import distinct_sketch, heavy_hitters
from tillstream.plans import audits, customers, topic_upkeep, words
from tillstream.registry import sql_statement
from tillstream.sources.invoices import read_current_invoices
from tillstream.streaming.words import vocabulary_size_stream

CURRENT_INVOICES_SQL = sql_statement("current_invoices")


def is_near(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(2, 0.05 * exact)


def assert_heavy_hitters(estimates: dict, exact: dict, min_share: float) -> None:
    total_count = sum(exact.values())
    assert {
        item for item, count in exact.items() if count >= min_share * total_count
    } <= set(estimates)
    for item, estimate in estimates.items():
        assert exact[item] >= min_share / 2 * total_count
        assert abs(estimate - exact[item]) <= min_share / 4 * total_count


def test_frequent_words(spark, tables):
    exact = dict(fetch_sql_rows(tables, sql_statement("word_count")))
    rows = words.word_heavy_hitters(spark, tables).collect()
    assert_heavy_hitters({row.word: row.estimate for row in rows}, exact, 0.001)
    assert {row.total_tokens for row in rows} == {sum(exact.values())}


def test_hot_keys(spark, tables):
    exact = defaultdict(dict)
    counts_sql = "SELECT topic, hex(msg_key), count(*) FROM topic_records WHERE msg_key IS NOT NULL"
    for topic, key, count in fetch_sql_rows(tables, f"{counts_sql} GROUP BY ALL"):
        exact[topic][key] = count
    rows = topic_upkeep.topic_hot_keys(spark, tables).collect()
    assert rows
    assert all(row.keyed_records == sum(exact[row.topic].values()) for row in rows)
    for topic, key_counts in exact.items():
        assert_heavy_hitters(
            {r.key_hex: r.estimate for r in rows if r.topic == topic}, key_counts, 0.01
        )


def test_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark):
    id_col = col("id")
    item_col = (
        when(id_col % 3 == 0, "")
        .when(id_col < 3_001, "early")
        .when(id_col % 301 == 1, "rare")
        .otherwise(id_col.cast("string"))
    )
    df = spark.range(0, 200_000, numPartitions=16).select(item_col.alias("item"))
    estimates = {
        row.item: row.estimate for row in heavy_hitters(df, [], "item", 0.01).collect()
    }
    assert set(estimates) == {"", "early"}
    assert_heavy_hitters(estimates, Counter(df.toArrow()["item"].to_pylist()), 0.01)


def test_distinct_sketch_is_bounded_counts_empty_strings_and_ignores_nulls(spark):
    small_df = spark.createDataFrame([("",), (None,), ("a",), ("a",)], "value string")
    assert small_df.agg(hll_sketch_estimate(distinct_sketch("value"))).first()[0] == 2

    sketch = distinct_sketch("id")
    sketch_stats_df = spark.range(500_000).agg(
        hll_sketch_estimate(sketch), length(sketch)
    )
    estimate, size_bytes = sketch_stats_df.first()
    assert is_near(estimate, 500_000)
    assert size_bytes < 17_000


def test_vocabulary_sizes(spark, tables):
    tokens_sql = sql_statement("line_tokens")
    exact = fetch_sql_rows(
        tables,
        f"SELECT channel_name, count(*), count(DISTINCT word) FROM ({tokens_sql}) GROUP BY 1",
    )
    actual = {
        row.channel_name: row for row in vocabulary_size_stream(spark, tables).collect()
    }
    assert len(actual) == len(exact)
    for channel, token_count, distinct_count in exact:
        assert actual[channel].tokens == token_count
        assert is_near(actual[channel].distinct_words, distinct_count)


def test_cards_per_item(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """SELECT item.item_code, count(*), count(DISTINCT customer_card_no)
        FROM (SELECT customer_card_no, unnest(invoice_line_items) AS item FROM invoices)
        WHERE item.item_code IS NOT NULL GROUP BY 1""",
    )
    actual = {
        r.item_code: r for r in customers.distinct_cards_approx(spark, tables).collect()
    }
    assert len(actual) == len(exact)
    for item_code, line_count, card_count in exact:
        assert actual[item_code].line_items == line_count
        assert is_near(actual[item_code].cards, card_count)


def test_rolling_active_cards(spark, tables):
    exact = fetch_sql_rows(
        tables,
        """WITH uses AS (
            SELECT DISTINCT store_id, floor(created_time / 864e5) AS used, customer_card_no AS card
            FROM invoices WHERE customer_card_no IS NOT NULL
        )
        SELECT store_id, today, count(DISTINCT card) FILTER (used = today),
            count(DISTINCT card) FILTER (today - used < 7), count(DISTINCT card)
        FROM (SELECT DISTINCT store_id, used AS today FROM uses) JOIN uses USING (store_id)
        WHERE today - used BETWEEN 0 AND 27 GROUP BY ALL""",
    )
    estimates_df = customers.rolling_active_cards_approx(spark, tables)
    epoch_day_df = estimates_df.withColumn("sale_day", unix_date("sale_day"))
    actual = {row[:2]: row[2:] for row in epoch_day_df.collect()}
    assert len(actual) == len(exact)
    assert all(all(map(is_near, actual[row[:2]], row[2:])) for row in exact)


def test_amount_quantiles(spark, tables):
    exact = fetch_sql_rows(
        tables,
        f"""SELECT store_id, list(total_amount ORDER BY total_amount) FROM ({CURRENT_INVOICES_SQL})
        WHERE total_amount IS NOT NULL GROUP BY 1""",
    )
    actual = {
        r.store_id: r for r in audits.invoice_amount_quantiles(spark, tables).collect()
    }
    assert len(actual) == len(exact)
    for store, amounts in exact:
        row, invoice_count = actual[store], len(amounts)
        assert row.invoices == invoice_count
        for quantile, estimate in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.002 * invoice_count + 1
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance <= quantile * invoice_count <= max_rank + tolerance
            )


def test_audit_sample_is_complete_and_deterministic(spark, tables):
    population_sizes = dict(
        fetch_sql_rows(
            tables,
            f"SELECT store_id, count(*) FROM ({CURRENT_INVOICES_SQL}) GROUP BY 1",
        )
    )
    sample = audits.invoice_audit_sample(spark, tables).collect()
    sample_sizes = Counter(row.store_id for row in sample)
    assert sample_sizes == {
        store: min(size, 25) for store, size in population_sizes.items()
    }
    assert len({row.invoice_number for row in sample}) == len(sample)
    assert all(
        row.weight == population_sizes[row.store_id] / sample_sizes[row.store_id]
        for row in sample
    )

    repartitioned_df = read_current_invoices(spark, tables).repartition(
        5, "total_amount"
    )
    assert set(audits.audit_sample(repartitioned_df).collect()) == set(sample)
    assert set(audits.audit_sample(repartitioned_df, seed=1).collect()) != set(sample)


def test_audit_sample_is_not_biased_by_arrival_order_or_amount(spark, data_dir):
    lower_half_flags = fetch_sql_rows(
        data_dir,
        f"""SELECT invoice_number,
            percent_rank() OVER (PARTITION BY store_id ORDER BY arrival_id) < 0.5,
            percent_rank() OVER (PARTITION BY store_id ORDER BY total_amount NULLS FIRST) < 0.5
        FROM ({CURRENT_INVOICES_SQL})""",
    )
    sampled = {
        row.invoice_number
        for row in audits.invoice_audit_sample(spark, data_dir).collect()
    }
    for in_lower_half in zip(
        *(flags for number, *flags in lower_half_flags if number in sampled)
    ):
        assert 0.4 <= sum(in_lower_half) / len(sampled) <= 0.6
