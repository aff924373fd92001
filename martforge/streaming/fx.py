"""FX spike flags kept current from the quote stream, retracting flags late quotes invalidate."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martforge.plans import cleaning as C
from martforge.schemas import FX_QUOTES, RATE
from martforge.streaming.log import EpochLog
from martforge.streaming.runner import drain

SPIKES = T.StructType(
    [
        T.StructField("rate_date", T.DateType()),
        T.StructField("base_currency", T.StringType()),
        T.StructField("quote_currency", T.StringType()),
        T.StructField("fx_rate", RATE),
        T.StructField("source", T.StringType()),
        T.StructField("ingested_at", T.TimestampNTZType()),
        T.StructField("rolling_median", T.DoubleType()),
        T.StructField("issue", T.StringType()),
    ]
)


def stream_fx_spikes(spark: SparkSession, stream: DataFrame, root: str) -> DataFrame:
    """Quotes -> spike quarantine. A batch recomputes the series it touches from all their
    quotes so far (best quote per day, trailing medians, flags) and replaces those series'
    flags, so a late quote that changes later medians also withdraws flags. A series is one
    day per row and a fixed calendar, so recomputing it is cheap."""
    log = EpochLog(spark, root)

    def handle(batch: DataFrame, epoch: int) -> None:
        if log.is_committed("quotes", epoch):
            return
        touched = batch.select("base_currency", "quote_currency").distinct()
        seen = log.read("quotes", FX_QUOTES)
        cond = [seen[c].eqNullSafe(touched[c]) for c in ("base_currency", "quote_currency")]
        quotes = seen.join(touched, cond, "left_semi").unionByName(batch.select(*[f.name for f in FX_QUOTES.fields]))
        spikes = C.fx_spikes(C.fx_with_spike_flags(C.best_fx_quotes(quotes)))
        log.commit("quotes", epoch, {"quotes": batch.select(*[f.name for f in FX_QUOTES.fields]), "spikes": spikes, "series": touched})

    drain(stream, f"{root}/_checkpoint", handle)
    return log.read_replaced("spikes", SPIKES, "series", ["base_currency", "quote_currency"])
