"""Language identification by word-first backoff (the HeLI method of Jauhiainen, Lindén and Jauhiainen, 2016).

A word that some language knows is scored by its log frequency in each language. Any other word is scored by the mean
over its longest character n-grams that some language knows. A text's score is the sum over all its words.

Every counted feature takes part. Of a large model only the commonest are broadcast, and the rest are found by joins.
"""

import math
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgermill.functions.logic import ColumnOrName
from ledgermill.llm.arrays import (
    count_pairs,
    build_list_array,
    find_matching_indices,
    matrix_to_list_array,
)
from ledgermill.llm.tasks import SLICE_BYTES, apply_text_udf, split_batches
from ledgermill.llm.words import (
    ALPHABETIC,
    WordCharacters,
    TokenizedTexts,
    split_unicode_words,
    hash_words,
)
from ledgermill.operators.keyed import last_per_key, lookup_join, union_by_name
from ledgermill.session import materialize

UNDETERMINED = "und"
MAX_NGRAM_SIZE = 5
MAX_FEATURES = 1_000_000
MAX_LANGUAGES = 1_000
MIN_SCORE = 0.5

_WHOLE_WORD = 0
# Where a language lacks a feature, it counts as this many times rarer than the rarest of its size in the model.
_UNSEEN_FACTOR = 10
_PREDICTION_TYPE = "struct<lang: string, score: double>"
_PARTIAL_SCORES_TYPE = """struct<
    totals: array<double>, scored: long, words: long, has_letter: boolean,
    rare: array<struct<key: long, text: binary, count: long>>
>"""
_MEAN_GAINS_SQL = """transform(array_distinct(gains.number), n -> struct(
    n AS number, aggregate(gains, 0D, (total, gram) -> total + if(gram.number = n, gram.gain, 0D)) / grams AS gain
))"""


@dataclass(frozen=True)
class LanguageModel:
    """The ``languages`` in order of their training words, and the broadcast arrays of their features.

    Those are the features' sorted hashes, their languages, and the log of how much likelier each is than unseen.
    If they are only the commonest, ``table`` holds all: each ``key`` with its ``gains`` by language ``number``.
    """

    languages: tuple[str, ...]
    longest_gram: int
    features: Broadcast
    table: DataFrame | None = None

    def predict(self, text: ColumnOrName) -> Column:
        """A struct of the likeliest ``lang`` of the whole text and a ``score`` from 0 to 1.

        The score is the language's posterior times the share of the words that gave any evidence, so it is 0 for an
        unknown script. Ties go to the language with more training words. A text that is null or has no letter, and
        any text if nothing was learnt, is "und" with score 0.

        A column can't join, so this broadcasts the whole model however large. :meth:`identify` has no such need.
        """
        whole = (
            self
            if self.table is None
            else replace(
                self,
                features=_broadcast_features(_explode_gains(self.table)),
                table=None,
            )
        )
        return apply_text_udf(text, whole._predict, _PREDICTION_TYPE)

    def identify(self, docs: DataFrame, *columns: ColumnOrName) -> DataFrame:
        """The ``columns`` of every row, and as ``found`` what :meth:`predict` says of its ``text``.

        One scan sums the broadcast words of each text. Only its other words are shuffled, to be looked up.
        """
        if self.table is None:
            return docs.select(*columns, self.predict("text").alias("found"))
        common = replace(self, table=None)

        def verdict(
            totals: pa.Array, scored: pa.Array, words: pa.Array, has_letter: pa.Array
        ) -> pa.Array:
            by_language = (
                totals.flatten().to_numpy().reshape(-1, len(common.languages)).T
            )
            return common._verdict(
                by_language, scored.to_numpy(), words.to_numpy(), has_letter
            )

        tally = apply_text_udf("text", common._tally, _PARTIAL_SCORES_TYPE)
        row = F.monotonically_increasing_id()
        tallies, _ = materialize(
            docs.select(*columns, tally.alias("_tally"), row.alias("_row")),
            "language-tallies",
        )
        rare = tallies.select("_row", F.inline("_tally.rare"))
        gains = self._look_up(rare.select("key", "text").distinct())
        summed = tallies.join(
            _sum_gains_by_row(lookup_join(rare.drop("text"), gains, ["key"], "inner")),
            "_row",
            "left",
        )
        totals = F.expr(
            "transform(_tally.totals, (total, n) -> total + coalesce(try_element_at(_gains, n), 0))"
        )
        scored = F.expr("_tally.scored + coalesce(_scored, 0)")
        found = F.arrow_udf(verdict, _PREDICTION_TYPE)(
            totals, scored, "_tally.words", "_tally.has_letter"
        )
        return summed.select("*", found.alias("found")).drop(
            "_row", "_tally", "_gains", "_scored"
        )

    def keep_identified(
        self,
        docs: DataFrame,
        languages: Collection[str] | None = None,
        min_score: float = MIN_SCORE,
    ) -> DataFrame:
        """The rows, with all their columns, whose ``text`` reaches ``min_score`` in one of ``languages``, or any."""
        wanted = self.languages if languages is None else languages

        def passes(found: Column) -> Column:
            return found.lang.isin(*wanted) & (found.score >= min_score)

        if self.table is None:
            return docs.filter(passes(self.predict("text")))
        digest = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
        rejects = self.identify(docs, digest.alias("_digest")).filter(
            ~passes(F.col("found"))
        )
        # Once written the rejects have a known size, so no text is shuffled while they are few.
        rejects, _ = materialize(
            rejects.select("_digest").distinct(), "language-rejects"
        )
        return docs.join(rejects, digest == rejects["_digest"], "left_anti")

    def _look_up(self, words: DataFrame) -> DataFrame:
        """The ``key`` and ``gains`` of those ``words`` (key, text) that the table knows, whole or by their n-grams."""
        words, _ = materialize(words.join(self.table, "key", "left"), "language-words")
        unseen = words.filter("gains IS NULL").select("key", "text")
        grams = unseen.mapInArrow(
            replace(self, table=None)._backoff_grams, "word long, size long, key long"
        )
        by_size = lookup_join(grams, self.table, ["key"], "inner").groupBy(
            "word", "size"
        )
        by_size = by_size.agg(
            F.flatten(F.collect_list("gains")).alias("gains"),
            F.count("*").alias("grams"),
        )
        longest = last_per_key(
            by_size.selectExpr("word AS key", "size", f"{_MEAN_GAINS_SQL} AS gains"),
            ["key"],
            ["size"],
        )
        known = words.filter("gains IS NOT NULL").select("key", "gains")
        return materialize(
            union_by_name([known, longest.drop("size")]), "language-gains"
        )[0]

    def _backoff_grams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Each word's n-grams, down to the first size at which the broadcast knows one; shorter ones can't count."""
        for batch in split_batches(batches):
            spellings = WordCharacters(batch["text"])
            unseen = np.ones(len(batch), bool)
            for size in range(self.longest_gram, 0, -1):
                word_of, grams = spellings.grams(size, np.flatnonzero(unseen))
                unseen[
                    word_of[find_matching_indices(grams, self.features.value[0])[0]]
                ] = False
                columns = {
                    "word": batch["key"].take(word_of),
                    "size": np.full(len(grams), size),
                }
                yield pa.record_batch(columns | {"key": grams.view(np.int64)})

    def _evidence(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words, languages, and gains that add up to each word's score in each language."""
        keys, languages, gains = self.features.value
        words, places = find_matching_indices(hash_words(vocabulary), keys)
        found = [(words, languages[places], gains[places])]
        spellings = WordCharacters(vocabulary)
        unseen = np.ones(len(vocabulary), bool)
        for size in range(self.longest_gram, 0, -1):
            unseen[words] = False
            word_of, grams = spellings.grams(size, np.flatnonzero(unseen))
            which, places = find_matching_indices(grams, keys)
            known_grams = np.bincount(
                word_of, np.bincount(which, minlength=len(grams)) > 0
            )
            words = word_of[which]
            found.append((words, languages[places], gains[places] / known_grams[words]))
        return tuple(np.concatenate(column) for column in zip(*found))

    def _sums(
        self,
        words: TokenizedTexts,
        scored: np.ndarray,
        languages: np.ndarray,
        gains: np.ndarray,
    ) -> tuple:
        """Each language's total for each text, and how many of each text's words are among the ``scored``."""
        text_of, size = words.texts(), len(words.counts())

        def per_row(scored: np.ndarray, values: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(
                text_of,
                np.bincount(scored, values, len(words.vocabulary))[words.ids],
                size,
            )

        totals = [
            per_row(scored[languages == n], gains[languages == n])
            for n in range(len(self.languages) or 1)
        ]
        return np.stack(totals, dtype=float), per_row(
            np.flatnonzero(np.bincount(scored))
        ).astype(np.int64)

    def _verdict(
        self,
        totals: np.ndarray,
        scored: np.ndarray,
        words: np.ndarray,
        has_letter: pa.Array,
    ) -> pa.Array:
        posterior = 1 / np.exp(totals - totals.max(axis=0)).sum(axis=0)
        score = posterior * scored / np.maximum(words, 1)
        names = self.languages or (UNDETERMINED,)
        lang = pc.if_else(
            has_letter, pa.array(names).take(totals.argmax(axis=0)), UNDETERMINED
        )
        return pa.StructArray.from_arrays(
            [lang, pc.if_else(has_letter, score, 0.0)], ["lang", "score"]
        )

    def _predict(self, texts: pa.Array) -> pa.Array:
        words = split_unicode_words(texts, ALPHABETIC)
        return self._verdict(
            *self._sums(words, *self._evidence(words.vocabulary)),
            words.counts(),
            _has_letter(texts),
        )

    def _tally(self, texts: pa.Array) -> pa.Array:
        """Each text's sums over the words that the broadcast holds, and its other words with their counts."""
        keys, languages, gains = self.features.value
        words = split_unicode_words(texts, ALPHABETIC)
        hashes = hash_words(words.vocabulary)
        known, places = find_matching_indices(hashes, keys)
        totals, scored = self._sums(words, known, languages[places], gains[places])
        is_rare = (np.bincount(known, minlength=len(hashes)) == 0)[words.ids]
        rows, ids, counts = count_pairs(words.texts()[is_rare], words.ids[is_rare])
        fields = [
            hashes[ids].view(np.int64),
            words.vocabulary.take(ids).cast(pa.binary()),
            counts,
        ]
        rare = build_list_array(
            pa.StructArray.from_arrays(fields, ["key", "text", "count"]),
            rows,
            len(texts),
        )
        fields = [
            matrix_to_list_array(totals.T),
            scored,
            words.counts(),
            _has_letter(texts),
            rare,
        ]
        return pa.StructArray.from_arrays(
            fields, ["totals", "scored", "words", "has_letter", "rare"]
        )


def _has_letter(texts: pa.Array) -> pa.Array:
    return pc.match_substring_regex(texts, r"\pL").fill_null(False)


def _sum_gains_by_row(words: DataFrame) -> DataFrame:
    """For each ``_row`` of ``words`` (_row, count, gains), its ``_gains`` by language and its ``_scored`` words."""
    gains = words.selectExpr("_row", "count", "posexplode(gains) AS (place, entry)")
    by_language = gains.groupBy("_row", F.expr("int(entry.number) AS number"))
    sums = by_language.agg(
        F.expr("sum(count * double(entry.gain)) AS gain"),
        F.expr("sum(if(place = 0, count, 0)) AS scored"),
    )
    as_map = F.map_from_entries(F.collect_list(F.struct("number", "gain")))
    return sums.groupBy("_row").agg(
        as_map.alias("_gains"), F.sum("scored").alias("_scored")
    )


def _explode_gains(table: DataFrame) -> DataFrame:
    return table.select("key", F.inline("gains"))


def _broadcast_features(features: DataFrame) -> Broadcast:
    keys, numbers, gains = (
        column.to_numpy()
        for column in features.select("key", "number", "gain").toArrow().columns
    )
    order = np.argsort(keys.view(np.uint64))
    return features.sparkSession.sparkContext.broadcast(
        (keys.view(np.uint64)[order], numbers[order], gains[order])
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, 2 * SLICE_BYTES):
        words = split_unicode_words(batch["text"], ALPHABETIC)
        languages = batch["lang"].dictionary_encode()
        lang, word, count = count_pairs(
            languages.indices.to_numpy()[words.texts()], words.ids
        )
        columns = {
            "lang": languages.dictionary.take(lang),
            "text": words.vocabulary.take(word).cast(pa.binary()),
        }
        yield pa.record_batch(columns | {"count": count})


def _count_features(
    longest_gram: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        spellings = WordCharacters(batch["text"])
        languages = batch["lang"].dictionary_encode()
        for size in range(longest_gram + 1):
            is_word = size == _WHOLE_WORD
            rows, keys = (
                (np.arange(len(batch)), hash_words(batch["text"]))
                if is_word
                else spellings.grams(size)
            )
            columns = {
                "lang": languages.take(rows),
                "key": keys.view(np.int64),
                "count": batch["count"].take(rows),
            }
            counts = (
                pa.table(columns)
                .group_by(["lang", "key"], use_threads=False)
                .aggregate([("count", "sum")])
            )
            columns = {
                "lang": counts["lang"].cast(pa.string()),
                "size": np.full(len(counts), size),
            }
            yield from pa.table(
                columns | {"key": counts["key"], "count": counts["count_sum"]}
            ).to_batches()


def _select_frequent_features(features: DataFrame, max_features: int) -> DataFrame:
    """The keys above the lowest cut-off on a grid of log frequencies that leaves ``max_features`` gains at most."""
    level = F.floor(-16 * F.col("log_frequency"))
    levels = sorted(features.groupBy(level).agg(F.sum(F.size("gains"))).collect())
    totals = accumulate(count for _, count in levels)
    fitting = (
        number for (number, _), total in zip(levels, totals) if total <= max_features
    )
    return features.filter(level <= max(fitting, default=-1))


def train_language_model(
    labelled: DataFrame,
    longest_gram: int = MAX_NGRAM_SIZE,
    max_features: int = MAX_FEATURES,
) -> LanguageModel:
    """Learn from the whole ``text`` of every row of ``labelled`` that has a ``lang``; other columns are ignored.

    Words are runs of letters in lower case. They are counted over all rows, repeated ones too, and n-grams are
    counted from the distinct words. The model keeps them all: ``max_features`` bounds only how many are broadcast,
    and changes no prediction. Without any labelled word the model knows no language.
    """

    def summed(counts: DataFrame, *key: str) -> DataFrame:
        return counts.groupBy(*key).agg(F.sum("count").alias("count"))

    texts = labelled.filter("lang IS NOT NULL").selectExpr(
        "string(lang) AS lang", "make_valid_utf8(text) AS text"
    )
    words = summed(
        texts.mapInArrow(_count_words, "lang string, text binary, count long"),
        "lang",
        "text",
    )
    features = words.mapInArrow(
        partial(_count_features, longest_gram),
        "lang string, size long, key long, count long",
    )
    features, measured = materialize(
        summed(features, "lang", "size", "key"), "language-features", rows=F.count("*")
    )

    totals = features.groupBy("lang", "size").agg(
        F.sum("count").alias("total"), F.min("count").alias("least")
    )
    by_words = totals.filter(F.col("size") == _WHOLE_WORD).orderBy(
        F.desc("total"), "lang"
    )
    languages = tuple(row.lang for row in by_words.take(MAX_LANGUAGES + 1))
    if len(languages) > MAX_LANGUAGES:
        raise ValueError(
            f"The column lang holds more than {MAX_LANGUAGES} values; it can't name languages."
        )
    number = (
        F.array_position(F.lit(list(languages)).cast("array<string>"), F.col("lang"))
        - 1
    ).cast("smallint")
    rarest = totals.groupBy("size").agg(F.expr("min(ln(least / total)) AS rarest"))
    shares = features.join(
        F.broadcast(totals.join(rarest, "size").withColumn("number", number)),
        ["lang", "size"],
    )
    shares = shares.withColumn("log_frequency", F.expr("ln(count / total)"))
    shares = shares.withColumn(
        "gain",
        (F.expr("log_frequency - rarest") + math.log(_UNSEEN_FACTOR)).cast("float"),
    )
    if measured["rows"] <= max_features:
        return LanguageModel(languages, longest_gram, _broadcast_features(shares))

    # A key is broadcast with all its languages or not at all, so that what a task finds there is final.
    gains = F.collect_list(F.struct("number", "gain")).alias("gains")
    table = shares.groupBy("key").agg(
        gains, F.max("log_frequency").alias("log_frequency")
    )
    table, _ = materialize(table, "language-model")
    common = _broadcast_features(
        _explode_gains(_select_frequent_features(table, max_features))
    )
    return LanguageModel(languages, longest_gram, common, table.select("key", "gains"))
