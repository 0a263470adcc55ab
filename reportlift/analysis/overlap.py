"""Find tests that share sites and may interfere with each other, without a pairwise self-join."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, monotonically_increasing_id

from reportlift.operators.components import connected_components
from reportlift.operators.skew import join_summary
from reportlift.operators.variants import merge_totals, tag_totals, with_variant
from reportlift.schema import TEST_KEY
from reportlift.scratch import materialize

_SITE = ["report_type", "site"]
_HAS_SITE_AND_DATE = "site IS NOT NULL AND date IS NOT NULL"


def concurrent_tests(df: DataFrame) -> DataFrame:
    """Compute the number of overlapping tests and the peak daily concurrency for each test's date range on a site.

    Both metrics are derived from a per-site timeline of how many ranges start and end on each calendar day.
    """
    tags = with_variant(tag_totals(df.filter(_HAS_SITE_AND_DATE), ["site"]))
    ranges = merge_totals(tags, (*TEST_KEY, "site"))
    ranges = materialize(
        ranges.selectExpr(
            *TEST_KEY, "site", "first_seen AS first_date", "last_seen AS last_date"
        )
    )

    events = ranges.selectExpr(
        *_SITE, "stack(2, first_date, 1, 0, last_date, 0, 1) AS (day, starts, ends)"
    )
    daily_counts = events.groupBy(*_SITE, "day").agg(
        F.sum("starts").alias("starts"), F.sum("ends").alias("ends")
    )
    concurrency = expr("sum(starts - ends)").over(
        Window.partitionBy(*_SITE).orderBy("day")
    ) + col("ends")
    # Concurrency only increases on days when a range starts, so the other days can be dropped.
    timelines = (
        daily_counts.withColumn("running", concurrency)
        .filter("starts > 0")
        .groupBy(*_SITE)
        .agg(expr("sort_array(collect_list(struct(day, starts, running))) AS timeline"))
    )
    entries_in_range = expr(
        "filter(timeline, entry -> entry.day >= first_date AND entry.day <= last_date)"
    )
    return (
        join_summary(ranges, timelines, _SITE)
        .withColumn("during", entries_in_range)
        .selectExpr(
            *ranges.columns,
            "aggregate(during.starts, during[0].running - during[0].starts - 1, (total, starts) -> total + starts)"
            " AS overlapping_tests",
            "array_max(during.running) AS peak_concurrent",
        )
    )


def interference_groups(df: DataFrame) -> DataFrame:
    """Group tests into connected components, where tests are connected if they ran on the same site and day.

    Each group is identified by its minimum test key. Each test gets an edge only to the minimum node id of each of
    its site-days, which yields the same components as connecting all pairs.
    """
    site_day_key = [*_SITE, "date"]
    tag_site_days = materialize(df.select(*site_day_key, "debug").distinct())
    tags = with_variant(tag_site_days.select("report_type", "debug").distinct())
    tests = materialize(
        tags.select(*TEST_KEY)
        .distinct()
        .withColumn("node", monotonically_increasing_id())
    )
    tag_nodes = materialize(
        tags.join(tests, list(TEST_KEY)).select("report_type", "debug", "node")
    )

    occurrences = tag_site_days.filter(_HAS_SITE_AND_DATE).join(
        tag_nodes, ["report_type", "debug"]
    )
    hubs = (
        occurrences.groupBy(*site_day_key)
        .agg(F.min("node").alias("a"), F.max("node").alias("last"))
        .filter("a < last")
    )
    edges = join_summary(occurrences, hubs, site_day_key).selectExpr("a", "node AS b")

    members = materialize(connected_components(tests, edges))
    groups = members.groupBy("component").agg(
        F.min("test_key").alias("group_key"), count("*").alias("group_size")
    )
    return join_summary(members, groups, ["component"]).select(
        *TEST_KEY, "group_key", "group_size"
    )
