"""Price-mix decomposition of the month-over-month change in mean amount."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, try_divide

from farelake.functions import exact
from farelake.functions.bands import DISTANCE_BANDS
from farelake.functions.months import period_from, period_number
from farelake.periods import PERIOD


def mean_amount_bridge(trips: DataFrame) -> DataFrame:
    """Decompose the month-over-month change in mean amount into mix and price effects per distance band.

    `mix_effect` is the band's change in share times its previous mean's difference from the previous overall mean.
    `price_effect` is its current share times the change in its mean. Summed over all bands, the effects equal the
    change in the overall mean. Trips without an amount are excluded, as are months whose previous calendar month has
    no priced trips.
    """
    month_window = Window.partitionBy("month")
    shares = _join_previous_month(trips).withColumns(
        {
            "share": try_divide(
                "priced_trips", F.sum("priced_trips").over(month_window)
            ),
            "previous_share": try_divide(
                "previous_trips", F.sum("previous_trips").over(month_window)
            ),
        }
    )
    previous_overall_mean = F.sum(col("previous_share") * col("previous_mean")).over(
        month_window
    )
    # A new band has no previous mean, so its entire contribution is attributed to the mix effect.
    mix_effect = expr("share - previous_share") * (
        coalesce("previous_mean", "mean_amount") - previous_overall_mean
    )
    return (
        shares.dropna(subset=["share", "previous_share"])
        .withColumns(period_from("month div 12", "month % 12 + 1"))
        .select(
            *PERIOD,
            DISTANCE_BANDS.label("band").alias("distance_bucket"),
            "priced_trips",
            "previous_trips",
            "mean_amount",
            "previous_mean",
            mix_effect.alias("mix_effect"),
            expr("coalesce(share * (mean_amount - previous_mean), 0) AS price_effect"),
        )
    )


def _join_previous_month(trips: DataFrame) -> DataFrame:
    """Return current and previous trip counts and means per month and band, keeping bands present in either month."""
    band_totals = trips.groupBy(
        *PERIOD, DISTANCE_BANDS.index("trip_distance").alias("band")
    ).agg(exact.sum_state("total_amount").alias("amounts"))
    return (
        band_totals.withColumn("mean", exact.mean("amounts"))
        .selectExpr("*", "explode(array(0, 1)) AS months_ago")
        .groupBy((period_number() + col("months_ago")).alias("month"), "band")
        .agg(
            expr("sum(IF(months_ago = 0, amounts.count, 0)) AS priced_trips"),
            expr("sum(IF(months_ago = 1, amounts.count, 0)) AS previous_trips"),
            expr("max(mean) FILTER (WHERE months_ago = 0) AS mean_amount"),
            expr("max(mean) FILTER (WHERE months_ago = 1) AS previous_mean"),
        )
        .filter("priced_trips + previous_trips > 0")
    )
