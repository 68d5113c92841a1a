"""Multinomial naive Bayes classifier that predicts sectors from company descriptions.

The model is a table of word counts. Subtracting a symbol's own counts gives exactly the model trained
without that symbol, so a single fit yields leave-one-out predictions for every labelled symbol.

Sector word frequencies are smoothed with corpus frequencies. A word then contributes equally to every sector
that has never used it, so a document only needs scoring against the sectors that use its words and the most
common remaining sector. Sector labels are free text, so a word may occur in thousands of sectors. Each word's top
sectors give a lower bound on the best score and an upper bound for all other sectors. These bounds are used to
prune candidates, and the remaining sectors are scored in full.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foliomark.catalog import Table
from foliomark.models.stored import StoredModel
from foliomark.operators.keyed import (
    first_per_key,
    skew_join,
    global_aggregates,
    top_per_key,
    union_all,
)
from foliomark.workspace import materialize, materialize_as_parquet

# Smoothing weight of corpus word frequencies, relative to a weight of 1 for the sector's own frequencies.
_BACKGROUND_WEIGHT = 1.0
# Larger than the rounding error in scores, so that a tied sector is never pruned.
_TIE_TOLERANCE = 1e-6


def tokenize_latest_descriptions(
    profiles: DataFrame, known_sectors: DataFrame
) -> DataFrame:
    """Tokenize each symbol's latest non-empty description into ``words`` and add its ``known_sector``, if any."""
    non_empty = profiles.filter(F.col("description") != "")
    latest = first_per_key(
        non_empty, ["request_symbol"], [F.desc("fetched_at"), F.desc("response_id")]
    )
    words = F.regexp_extract_all(F.lower("description"), F.lit(r"[\p{L}\p{N}]+"), 0)
    documents = latest.select(
        F.col("request_symbol").alias("symbol"), words.alias("words")
    )
    return materialize(
        documents.join(
            known_sectors.withColumnRenamed("sector", "known_sector"), "symbol", "left"
        )
    )


def _word_score(rate: Column) -> Column:
    """Return the score that a word occurring ``uses`` times adds to a sector where its frequency is ``rate``."""
    return F.col("uses") * F.log1p(rate / (_BACKGROUND_WEIGHT * F.col("share")))


def _leave_one_out_total(total_column: str, held_out_count: Column | int) -> Column:
    return F.col(total_column) - F.when(
        F.col("sector") == F.col("known_sector"), held_out_count
    ).otherwise(0)


@dataclass(frozen=True)
class SectorModel(StoredModel):
    """Naive Bayes parameters: corpus word frequencies, per-sector word counts and sector totals."""

    TABLES = (
        Table("sector_model_words", "word string, share double, trailing_rate double"),
        Table(
            "sector_model_counts",
            "word string, sector string, count bigint, leads boolean",
        ),
        Table(
            "sector_model_sectors",
            "sector string, symbol_count bigint, word_count bigint",
        ),
    )

    words: DataFrame
    counts: DataFrame
    sectors: DataFrame

    @classmethod
    def fit(cls, symbols: DataFrame, sectors_per_word: int = 64) -> "SectorModel":
        """Fit the model by counting words in the labelled rows of ``tokenize_latest_descriptions``.

        Each word's top ``sectors_per_word`` sectors by rate are scored first, and its ``trailing_rate`` is an upper
        bound on the rate in all other sectors. ``sectors_per_word`` affects prediction cost, but not the result.
        """
        labelled = symbols.withColumnRenamed("known_sector", "sector").dropna(
            subset="sector"
        )
        sectors = labelled.groupBy("sector").agg(
            F.count("*").alias("symbol_count"),
            F.sum(F.array_size("words")).alias("word_count"),
        )
        counts = (
            labelled.select("sector", F.explode("words").alias("word"))
            .groupBy("word", "sector")
            .count()
        )
        rates = materialize_as_parquet(
            skew_join(counts, sectors, "sector").withColumn(
                "rate", F.col("count") / F.col("word_count")
            )
        )
        ranked = top_per_key(
            rates, ["word"], [F.desc("rate")], sectors_per_word + 1, "rank"
        )
        cutoffs = ranked.filter(F.col("rank") > sectors_per_word).select(
            "word", F.col("rate").alias("trailing_rate")
        )
        corpus_size = global_aggregates(symbols, count=F.sum(F.array_size("words")))[
            "count"
        ]
        corpus_counts = (
            symbols.select(F.explode("words").alias("word")).groupBy("word").count()
        )
        corpus_rates = corpus_counts.select(
            "word", (F.col("count") / corpus_size).alias("share")
        )
        words = materialize_as_parquet(
            corpus_rates.join(cutoffs, "word", "left").fillna({"trailing_rate": 0.0})
        )
        is_top_sector = (F.col("rate") > F.col("trailing_rate")).alias("leads")
        return cls(
            words,
            skew_join(rates, words, "word").select(
                "word", "sector", "count", is_top_sector
            ),
            sectors,
        )

    def predict(self, symbols: DataFrame) -> DataFrame:
        """Predict the most likely sector for each symbol.

        Rows with a ``known_sector`` must have been in the training data, because their own counts are subtracted.
        """
        document_columns = [
            "symbol",
            "known_sector",
            F.array_size("words").alias("length"),
        ]
        words = symbols.select(*document_columns, F.explode("words").alias("word"))
        term_counts = skew_join(
            words.groupBy(words.columns).agg(F.count("*").alias("uses")),
            self.words,
            "word",
            "inner",
        )
        term_counts = materialize_as_parquet(
            term_counts.withColumn("slack", _word_score(F.col("trailing_rate")))
        )
        # Take the top two, since the most common sector may drop to second once the symbol is held out.
        largest_sectors = self.sectors.orderBy(F.desc("symbol_count"), "sector").limit(
            2
        )
        with_fallbacks = symbols.withColumn(
            "common", global_aggregates(largest_sectors, all=F.collect_list("sector"))
        )
        fallbacks = with_fallbacks.select(
            *document_columns, F.explode("common.all").alias("sector")
        )
        scores = self._scores(self._contending_terms(term_counts, fallbacks), fallbacks)
        top_scores = first_per_key(scores, ["symbol"], [F.desc("score"), "sector"])
        predictions = top_scores.select(
            "symbol", F.col("sector").alias("predicted_sector")
        )
        return symbols.drop("words").join(predictions, "symbol", "left")

    def _scores(self, terms: DataFrame, fallbacks: DataFrame) -> DataFrame:
        """Compute ``score`` per symbol and sector from the given terms only. ``spent`` is the sum of their slack."""
        count = _leave_one_out_total("count", F.col("uses"))
        sector_size = _leave_one_out_total("symbol_count", 1)
        term_score = F.when(
            count > 0,
            _word_score(count / _leave_one_out_total("word_count", F.col("length"))),
        ).otherwise(0.0)
        # Round so that floating-point summation order does not break ties between sectors.
        score = F.round(F.log(F.max(sector_size)) + F.sum(term_score), 8).alias("score")
        terms = skew_join(union_all([terms, fallbacks]), self.sectors, "sector").filter(
            sector_size > 0
        )
        return terms.groupBy("symbol", "sector").agg(
            score, F.coalesce(F.sum("slack"), F.lit(0.0)).alias("spent")
        )

    def _contending_terms(
        self, term_counts: DataFrame, fallbacks: DataFrame
    ) -> DataFrame:
        """Join ``term_counts`` to the word counts of each symbol's candidate sectors, pruning those that cannot win.

        A word contributes between 0 and its ``slack`` to the score of any sector outside its top sectors.
        """
        partial_scores = materialize_as_parquet(
            self._scores(
                skew_join(term_counts, self.counts.filter("leads"), "word", "inner"),
                fallbacks,
            )
        )
        lower_bounds = partial_scores.groupBy("symbol").agg(
            F.max("score").alias("to_beat")
        )
        total_slack = term_counts.groupBy("symbol").agg(F.sum("slack").alias("slack"))
        threshold = F.col("to_beat") - F.col("slack") - _TIE_TOLERANCE
        # Skip pruning if a sector could win without being a top sector for any of the symbol's words.
        skip_pruning = (
            global_aggregates(self.sectors, prior=F.log(F.max("symbol_count")))["prior"]
            >= threshold
        )
        thresholds = materialize_as_parquet(
            lower_bounds.join(total_slack, "symbol").select(
                "symbol", threshold.alias("bar"), skip_pruning.alias("open")
            )
        )
        prunable = thresholds.filter("not open")
        above_threshold = (
            partial_scores.join(prunable, "symbol")
            .filter("score - spent >= bar")
            .select("symbol", "sector")
        )
        # Always include the known sector: holding out a document can raise that sector's rates above the bound.
        known_sectors = term_counts.join(prunable, "symbol", "left_semi").select(
            "symbol", F.col("known_sector").alias("sector")
        )
        candidates = above_threshold.unionByName(known_sectors).distinct()
        candidate_terms = skew_join(
            term_counts.join(candidates, "symbol"),
            self.counts,
            ["word", "sector"],
            "inner",
        )
        unpruned_terms = skew_join(
            term_counts.join(thresholds.filter("open"), "symbol", "left_semi"),
            self.counts,
            "word",
            "inner",
        )
        return candidate_terms.unionByName(unpruned_terms)
