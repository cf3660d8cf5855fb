"""Label rows in batches using a scorer with a per-call row limit."""

import logging
from collections.abc import Callable, Iterator, Mapping

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType

Scorer = Callable[[pd.DataFrame], pd.DataFrame]
"""Takes a batch of rows and returns their labels in the same order."""


def score_in_batches(
    df: DataFrame,
    key_col: str,
    scorer: Scorer,
    fallback: Mapping[str, str],
    batch_size: int,
) -> DataFrame:
    """Return each row's key and the scorer's labels, with one label column per `fallback` key.

    If the scorer raises or returns the wrong shape, the batch gets the fallback labels.
    """
    fallback = dict(fallback)
    schema = StructType(
        [df.schema[key_col], *[StructField(name, StringType()) for name in fallback]]
    )

    def score_partition(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            for start in range(0, len(chunk), batch_size):
                batch = chunk.iloc[start : start + batch_size]
                try:
                    labels = scorer(batch)
                    scored = batch[[key_col]].assign(
                        **{name: list(labels[name]) for name in fallback}
                    )
                except Exception:
                    logging.getLogger("kinfold").exception(
                        "a batch of %d rows failed", len(batch)
                    )
                    scored = batch[[key_col]].assign(**fallback)
                yield scored

    return df.mapInPandas(score_partition, schema)
