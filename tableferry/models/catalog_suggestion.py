"""Suggest a target catalog for each object based on how the other objects are mapped.

Each other mapped object in the same database votes for its catalog. A naive Bayes model over the
words in the database name, trained on all other databases, adds the weight of one more vote. This
breaks ties and covers databases with no mappings yet. Both signals are counts from which an object's
own contribution can be subtracted, so every suggestion is a leave-one-out prediction. Weights are
fixed-point integers, so sums do not depend on aggregation order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_union,
    col,
    collect_list,
    count,
    exp,
    explode,
    lit,
    log,
    log1p,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from tableferry.operators.descriptions import OBJECT_KEYS, get_listed_objects
from tableferry.operators.skew import skew_aware_join
from tableferry.sources.scratch import checkpoint_reliably

_VOTE_SCALE = 1_000_000
_SMOOTHING = 0.1


def _to_fixed_point(value: Column) -> Column:
    return F.round(value * _VOTE_SCALE).cast("bigint")


def _compute_fallback_votes(votes: DataFrame) -> DataFrame:
    """Split one vote per database across other databases' most common catalogs by naive Bayes."""
    sort_key = when(col("catalog").isNotNull(), struct(-col("votes"), "catalog"))
    # Every name includes the empty token, so its counts give the catalog priors.
    words = array_union(split("db_name", r"\P{L}+"), array(lit("")))
    database_words = (
        votes.groupBy("db_name")
        .agg(F.min(sort_key)["catalog"].alias("usual"))
        .withColumns({"word_count": size(words) - 1, "word": explode(words)})
    )
    word_catalog_counts = (
        database_words.dropna().groupBy("word", col("usual").alias("catalog")).count()
    )

    leave_one_out_count = col("count") - col("catalog").eqNullSafe(col("usual")).cast(
        "int"
    )
    is_word = col("word") != ""
    num_databases = col("databases")
    word_evidence = (
        F.sum(
            when(
                is_word, _to_fixed_point(log1p(leave_one_out_count / _SMOOTHING))
            ).otherwise(0)
        )
        / _VOTE_SCALE
    )
    base_log_likelihood = col("word_count") * log(
        _SMOOTHING / (num_databases + 2 * _SMOOTHING)
    )
    database_window = Window.partitionBy("db_name")
    return (
        skew_aware_join(database_words, word_catalog_counts, "word", "inner")
        .groupBy("db_name", "word_count", "catalog")
        .agg(
            F.max(when(~is_word, leave_one_out_count)).alias("databases"),
            word_evidence.alias("evidence"),
        )
        .filter(num_databases > 0)
        .withColumn("score", log(num_databases) + col("evidence") + base_log_likelihood)
        .withColumn(
            "odds",
            _to_fixed_point(exp(col("score") - F.max("score").over(database_window))),
        )
        .select(
            "db_name",
            "catalog",
            _to_fixed_point(col("odds") / F.sum("odds").over(database_window)),
        )
    )


def suggest_catalogs(mappings: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each listed object's ``mapped_catalog`` and a leave-one-out ``suggested_catalog``.

    ``confidence`` is the suggested catalog's fraction of the votes.
    """
    mapped_catalogs = mappings.groupBy("source_database", "source_table").agg(
        F.min("target_catalog")
    )
    objects = get_listed_objects(listing).join(
        mapped_catalogs.toDF(*OBJECT_KEYS, "catalog"), list(OBJECT_KEYS), "left"
    )
    objects = checkpoint_reliably(objects)
    votes = objects.groupBy("db_name", "catalog").agg(
        (count("*") * _VOTE_SCALE).alias("votes")
    )
    votes = checkpoint_reliably(votes)

    # Each database has one candidate per catalog. Excluding an object's own vote can only promote
    # the runner-up, so keep the top two.
    candidate_struct = struct((-col("votes")).alias("deficit"), "catalog")
    top_candidates = (
        votes.dropna()
        .union(_compute_fallback_votes(votes))
        .groupBy("db_name", "catalog")
        .agg(F.sum("votes").alias("votes"))
        .groupBy("db_name")
        .agg(
            F.slice(sort_array(collect_list(candidate_struct)), 1, 2).alias("leaders"),
            F.sum("votes").alias("total"),
        )
    )

    def exclude_own_vote(candidate: Column) -> Column:
        own_vote = when(candidate["catalog"] == col("catalog"), _VOTE_SCALE).otherwise(
            0
        )
        return candidate.withField("deficit", candidate["deficit"] + own_vote)

    winning_votes = -col("winner.deficit")
    total_votes = col("total") - when(
        col("catalog").isNotNull(), _VOTE_SCALE
    ).otherwise(0)
    return (
        skew_aware_join(objects, top_candidates, "db_name")
        .withColumn("winner", array_min(transform("leaders", exclude_own_vote)))
        .select(
            *OBJECT_KEYS,
            col("catalog").alias("mapped_catalog"),
            when(winning_votes > 0, col("winner.catalog")).alias("suggested_catalog"),
            when(winning_votes > 0, winning_votes / total_votes)
            .otherwise(0.0)
            .alias("confidence"),
        )
    )
