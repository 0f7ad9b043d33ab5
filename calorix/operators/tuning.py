"""What a wider or narrower detection band costs and finds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calorix.operators.band import RECORD_ID, SERIES_KEY, band_context

#: Band widths compared, in rounded standard deviations.
WIDTHS = tuple(w / 2 for w in range(4, 13))
#: Height of the spike that every series gets: the mean noise of a broken sensor.
SPIKE = 33.33


def is_middle() -> Column:
    return F.col("pos") == F.floor(F.col("n") / 2)


def width_counts(context: DataFrame, widths: Sequence[float]) -> DataFrame:
    """Per width: all series, those with more than one reading outside the band, and those whose middle reading is.

    A series is summed up in one row for all widths, so readings are neither repeated nor shuffled per width.
    """
    apart = F.abs(F.col("val") - F.col("baseline"))
    outside = [F.coalesce(F.col("varied") & (apart > w * F.col("std_temp") + 1e-9), F.lit(False)) for w in widths]
    series = context.groupBy(*SERIES_KEY).agg(
        F.array(*map(F.count_if, outside)).alias("all"), F.array(*[F.count_if(out & is_middle()) for out in outside]).alias("middle")
    )
    rows = [
        F.struct(F.lit(float(w)).alias("width"), F.count("*").alias("windows"),
                 F.count_if(F.get("all", i) > 1).alias("flagged"), F.count_if(F.get("middle", i) > 0).alias("found"))
        for i, w in enumerate(widths)
    ]
    return series.agg(F.array(*rows).alias("rows")).select(F.inline("rows"))


def width_trade_off(readings: DataFrame, window: str = "5 seconds", widths: Sequence[float] = WIDTHS, spike: float = SPIKE,
                    **series_options) -> DataFrame:
    """Per band width: series, those flagged as they are and with a spike each, and those whose spike is found.

    The spike raises the middle reading of every series, which keeps its place; baselines and deviations
    are computed anew. Copies of a record count once.
    """
    plain = band_context(readings, window, **series_options)
    raised = plain.select(*RECORD_ID, "id", "time", F.when(is_middle(), F.col("val") + spike).otherwise(F.col("val")).alias("val"))
    before = width_counts(plain, widths).select("width", "windows", "flagged")
    after = width_counts(band_context(raised, window, **series_options), widths)
    return before.join(after.select("width", F.col("flagged").alias("flagged_spiked"), "found"), "width")
