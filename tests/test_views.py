"""Published views answer Spark SQL like the reports they wrap."""

from __future__ import annotations

from fleetwise import jobs
from fleetwise.plans.views import publish_views
from fleetwise.sources.tables import FleetTables


def test_views_answer_sql(spark, sf0001):
    names = publish_views(FleetTables(spark, sf0001), prefix="t_")
    assert "t_truck_performance_tiers" in names and "t_trucks" in names
    tiers = spark.sql(
        "SELECT performance_tier, count(*) AS n FROM t_truck_performance_tiers GROUP BY performance_tier"
    ).collect()
    expected = {r.performance_tier: r.truck_count for r in jobs.tier_distribution(spark, sf0001).collect()}
    assert {r.performance_tier: r.n for r in tiers} == expected
    # Publishing again replaces the views instead of failing.
    publish_views(FleetTables(spark, sf0001), prefix="t_")
    assert spark.sql("SELECT count(*) FROM t_kpi_dashboard").first()[0] == 1
