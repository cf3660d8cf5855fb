"""Infer each account's likely gender from its first name, using self-reported genders as labels."""

from datetime import datetime

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_if,
    lit,
    lower,
    posexplode,
    right,
    sort_array,
    struct,
    substring_index,
    when,
)

from kinfold.functions.contact import person_name
from kinfold.models.accounts import with_meta_columns
from kinfold.operators.batches import Scorer, score_in_batches
from kinfold.operators.joins import lookup
from kinfold.storage.scratch import stage

NAMES_PER_BATCH = 200
UNKNOWN = {"gender": "unknown", "confidence": "low"}

# Names are matched on suffixes of these lengths, then on the full given name.
SUFFIX_LENGTHS = (1, 2, 3)


def label_users(
    site_users: DataFrame, training_cutoff: datetime, scorer: Scorer | None = None
) -> DataFrame:
    """Return each account's first name, predicted gender and confidence.

    Each distinct name is scored once. Scorer batches contain `first_name` and the arrays `male` and
    `female`, which hold self-reported gender counts per name suffix, shortest first, among users
    registered before `training_cutoff`. A custom scorer may ignore these counts.
    """
    reported_gender = when(col("user_registered") < training_cutoff, col("gender"))
    users = stage(
        with_meta_columns(site_users, "first_name", "gender").select(
            "user_id",
            person_name("first_name").alias("first_name"),
            reported_gender.alias("declared"),
        ),
        "first-names",
    )
    scorer = scorer or make_suffix_scorer()
    labels = score_in_batches(
        _collect_suffix_counts(users), "first_name", scorer, UNKNOWN, NAMES_PER_BATCH
    )
    return lookup(users.drop("declared"), labels, "first_name").fillna(UNKNOWN)


def make_suffix_scorer(prior_weight: float = 3.0) -> Scorer:
    """Build the default scorer, which uses each suffix's estimate as the next longer one's prior.

    The prior has a pseudocount of `prior_weight`, so one outlier cannot flip a rare name's label.
    """

    def score_batch(batch: pd.DataFrame) -> pd.DataFrame:
        male_prob = np.full(len(batch), 0.5)
        for male_count, female_count in zip(
            np.stack(batch.male).T, np.stack(batch.female).T, strict=True
        ):
            male_prob = (male_count + prior_weight * male_prob) / (
                male_count + female_count + prior_weight
            )
        max_prob = np.maximum(male_prob, 1 - male_prob)
        gender = np.select(
            [male_prob > 0.5, male_prob < 0.5], ["male", "female"], "unknown"
        )
        confidence = np.select(
            [max_prob >= 0.9, max_prob >= 0.7], ["high", "medium"], "low"
        )
        return pd.DataFrame({"gender": gender, "confidence": confidence})

    return score_batch


def count_labels(labelled_users: DataFrame) -> DataFrame:
    """Count users per predicted gender and confidence level."""
    return labelled_users.groupBy(*UNKNOWN).agg(count("*").alias("users"))


def _collect_suffix_counts(users: DataFrame) -> DataFrame:
    name_counts = (
        users.dropna(subset="first_name")
        .groupBy("first_name")
        .agg(
            count_if(col("declared") == "male").alias("male"),
            count_if(col("declared") == "female").alias("female"),
        )
    )
    given_name = lower(substring_index("first_name", " ", 1))
    suffixes = [
        *[right(given_name, lit(length)) for length in SUFFIX_LENGTHS],
        given_name,
    ]
    name_suffixes = name_counts.select(
        "*", posexplode(array(*suffixes)).alias("level", "ending")
    )
    suffix_counts = name_suffixes.groupBy("level", "ending").agg(
        F.sum("male").alias("male"), F.sum("female").alias("female")
    )
    return (
        lookup(name_suffixes.drop("male", "female"), suffix_counts, "level", "ending")
        .groupBy("first_name")
        .agg(
            sort_array(collect_list(struct("level", "male", "female"))).alias("levels")
        )
        .select("first_name", "levels.male", "levels.female")
    )
