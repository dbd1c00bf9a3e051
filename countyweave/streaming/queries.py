"""Streaming aggregations. Results are independent of arrival order and micro-batch boundaries.

No query uses a watermark, since corrections arrive years late and must still be included. The queries use
Spark's built-in aggregates, which partially aggregate hot keys before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_if, expr, year

from countyweave.functions.parsing import is_number
from countyweave.operators.frames import lookup_by_key, has_same_rows
from countyweave.operators.ordering import latest_per_key
from countyweave.operators.skew import salted_join
from countyweave.plans.health import filter_county_measurements
from countyweave.plans.homelessness import COC_YEAR
from countyweave.plans.series import REVISION_ORDER
from countyweave.plans.star import COUNTY_YEAR
from countyweave.settings import HEALTH_MEASURES
from countyweave.storage.partitioned import PLACEMENT_COLUMNS
from countyweave.storage.scratch import materialize
from countyweave.streaming.runner import Rollup, StreamTarget

ARRIVAL_ORDER = ["landed_at", "row_id"]


def maintain_health_means(health: DataFrame, target: StreamTarget) -> DataFrame:
    """Maintain the running means of the health measures per county and year."""
    means = [
        expr(f"avg(if(measure_id = '{measure}', data_value, NULL)) AS {name}")
        for measure, name in HEALTH_MEASURES.items()
    ]
    pivoted = (
        filter_county_measurements(health)
        .groupBy(COUNTY_YEAR)
        .agg(*means, expr("count(*) AS row_count"))
    )
    return target.upsert(pivoted, COUNTY_YEAR)


def maintain_arrival_metrics(
    raw: DataFrame, target: StreamTarget, late_after_days: int
) -> DataFrame:
    """Maintain counts of rows, invalid values and late arrivals per release week and state."""
    valid_count = count_if(is_number("data_value"))
    weekly_metrics = raw.groupBy(
        expr("trunc(date(released_at), 'week') AS week_start"), "state_abbr"
    ).agg(
        expr("count(*) AS row_count"),
        (count("*") - valid_count).alias("bad_value_count"),
        expr(
            f"count_if(landed_at > released_at + INTERVAL {24 * late_after_days:d} HOURS) AS late_count"
        ),
    )
    return target.upsert(weekly_metrics, ["week_start", "state_abbr"])


class AnnualMeans(Rollup):
    """Annual mean of each series, using the latest revision of every date."""

    detail_key = ("series_id", "day")
    key = ("series_id", "year")

    def __init__(self, observations: DataFrame, target: StreamTarget):
        daily_values = observations.selectExpr(
            "*", "year(day) AS year", "value AS lowest", "value AS highest"
        )
        super().__init__(daily_values, target)

    def merge(
        self, details: DataFrame, placement_columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return the latest release per series and date, with the min and max value across all revisions."""
        min_max_aggs = {
            "lowest": F.min(coalesce("lowest", "value")),
            "highest": F.max(coalesce("highest", "value")),
        }
        return latest_per_key(
            details,
            [*placement_columns, *self.detail_key],
            REVISION_ORDER,
            **min_max_aggs,
        )

    def merge_first(self, details: DataFrame) -> DataFrame:
        """Merge the initial backfill in the tasks that write it, so that it is shuffled only once."""
        tasks, is_skewed = self.details.plan_tasks(details)
        # A single release's min and max equal its value, so null them to avoid shuffling it three times.
        details = details.withColumns(
            dict.fromkeys(["lowest", "highest"], expr("double(NULL)"))
        )
        if is_skewed is not None:
            details = details.filter(~is_skewed).unionByName(
                self.merge(details.filter(is_skewed))
            )
        repartitioned = self.details.gather(details, tasks).drop("year")
        return self.merge(repartitioned, PLACEMENT_COLUMNS).withColumn(
            "year", year("day")
        )

    def revise(self, changed: DataFrame) -> DataFrame:
        """Recompute each series and year that contains a changed date."""
        return self.summarize(
            lookup_by_key(self.details.read_near(changed), changed, self.key)
        )

    def summarize(self, details: DataFrame) -> DataFrame:
        """Compute the mean, date count and revised date count per series and year."""
        return details.groupBy(*self.key).agg(
            expr("avg(value) AS value"),
            expr("count(*) AS date_count"),
            expr("count_if(lowest < highest) AS revised_dates"),
        )


class CountyEstimates(Rollup):
    """County homelessness estimates, allocated from the latest count of each overlapping CoC."""

    detail_key = COC_YEAR
    key = COUNTY_YEAR

    def __init__(self, pit_counts: DataFrame, bridge: DataFrame, target: StreamTarget):
        self.bridge = bridge
        counts = pit_counts.select(*COC_YEAR, *ARRIVAL_ORDER, "total_homeless_count")
        super().__init__(counts.dropna(subset="total_homeless_count"), target)

    def merge(self, details: DataFrame) -> DataFrame:
        """Return the latest count per CoC and year."""
        return latest_per_key(details, COC_YEAR, ARRIVAL_ORDER)

    def summarize(self, details: DataFrame) -> DataFrame:
        """Compute the number of reporting CoCs and the weighted sum of their counts per county and year."""
        return self._shares(self.bridge, details, ["coc_code"])

    def revise(self, changed: DataFrame) -> DataFrame:
        """Recompute the counties of the changed CoCs, which also requires the counts of their other CoCs."""
        affected_keys = (
            salted_join(self.bridge, changed.select(COC_YEAR), ["coc_code"])
            .select(COUNTY_YEAR)
            .distinct()
        )
        bridge_rows = salted_join(self.bridge, affected_keys, ["county_fips"])
        return self._shares(bridge_rows, self.details.read_near(bridge_rows), COC_YEAR)

    @staticmethod
    def _shares(
        bridge_rows: DataFrame, details: DataFrame, join_keys: list[str]
    ) -> DataFrame:
        return (
            salted_join(bridge_rows, details, join_keys)
            .groupBy(COUNTY_YEAR)
            .agg(
                expr("count(*) AS coc_count"),
                expr(
                    "sum(total_homeless_count * overlap_ratio) AS estimated_homeless_count"
                ),
            )
        )


def maintain_county_estimates(
    pit_counts: DataFrame, bridge: DataFrame, target: StreamTarget
) -> DataFrame:
    """Maintain the county estimates using a bridge table that is fixed while the stream runs.

    The bridge is stored alongside the target table. If a run starts with a different bridge, all estimates are
    recomputed first, so that they never mix old and new weights.
    """
    store = target.store
    bridge_name = f"{target.name}_bridge"
    if not store.has(bridge_name):
        return CountyEstimates(
            pit_counts, store.replace(bridge_name, bridge), target
        ).maintain()
    bridge = materialize(bridge, "bridge")
    estimates = CountyEstimates(pit_counts, bridge, target)
    if not has_same_rows(bridge, store.read(bridge_name, bridge.schema)):
        estimates.rebuild()
        store.replace(bridge_name, bridge)
    return estimates.maintain()
