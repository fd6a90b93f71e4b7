"""Toxicity scores from gradient-boosted trees over dense text features.

A lexicon of words and word stems that set toxic texts apart is learned from labelled
documents. Every text is then described by a few numbers: how dense and how
strong its lexicon words are, how many stand near a second-person word, how
many were disguised by digits or symbols, and its rates of capitals, punctuation
and disguised words. Boosted trees score these, and isotonic regression on rows
that the trees did not see turns the scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlake.llm.storage import stored
from ledgerlake.llm.words import Words, plain_strings, slices, split_words, sums

# Labelled rows that the lexicon and the trees are fitted on at most.
LABELLED_ROWS = 20_000
LEXICON_WORDS = 400
STEMS = (4, 5, 6)  # letters of a word's beginning that the lexicon may hold instead of the word
FOLDS = 5  # fold 0 is held out, fold 1 calibrates
NEAR_WORDS = 5

# Second-person words in English, German, French and Spanish.
SECOND_PERSON = (
    "you your yours yourself u ur du dich dir dein deine deiner ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros"
).split()
# Insults that the lexicon starts with, in the same languages, and their weight.
INSULTS = (
    "idiot moron stupid dumb loser scum trash worthless pathetic disgusting clown fool jerk filth "
    "dumm dummkopf trottel depp versager abschaum wertlos erbärmlich widerlich ekelhaft blöd "
    "idiote imbécile crétin débile stupide minable pathétique dégoûtant ordure raclure abruti "
    "idiota imbécil estúpido estúpida tonto inútil basura patético asqueroso payaso escoria"
).split()
INSULT_WEIGHT = 3.0
# Digits and symbols that stand for letters in disguised words.
DISGUISES = str.maketrans("013457@$!", "oieastasi")

FEATURES = [
    "lexicon_density", "lexicon_strength", "strongest", "lexicon_words", "near_second_person", "disguised_density",
    "capitals", "punctuation", "disguise_rate", "log_words",
]
FEATURES_TYPE = "doc_id long, " + ", ".join(f"{f} double" for f in FEATURES)


def _bare(words: Words) -> pa.Array:
    """The distinct words in lower case without outer punctuation."""
    return pc.utf8_trim(pc.utf8_lower(words.distinct), characters=".,;:?\"'()[]{}<>|*%&-#")


def _uncovered(bare: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Which words mix letters with digits or symbols, and all words with those read as letters."""
    mixed = pc.match_substring_regex(bare, r"\pL[0-9@$!*._-]+\pL|[0-9@$!]\pL+|\pL[0-9@$]").to_numpy(zero_copy_only=False)
    plain = bare.to_pylist()
    for i in np.flatnonzero(mixed).tolist():
        plain[i] = "".join(c for c in plain[i].translate(DISGUISES) if c.isalpha())
    return mixed, pa.array(plain, pa.large_string())


def _entries(bare: pa.Array) -> list[pa.Array]:
    """What each word may be listed as: the word itself, and each longer word's stems with a star."""
    size, star, nothing = pc.utf8_length(bare), *(pa.scalar(x, bare.type) for x in ("*", ""))
    stems = [pc.binary_join_element_wise(pc.utf8_slice_codeunits(bare, 0, n), star, nothing) for n in STEMS]
    return [bare, *(pc.if_else(pc.greater(size, n), stem, nothing) for n, stem in zip(STEMS, stems))]


def _features(lexicon: dict[str, float]):
    listed = pa.array(list(lexicon), pa.large_string())
    weights = np.array([*lexicon.values(), 0.0])
    second = pa.array(SECOND_PERSON, pa.large_string())

    def weigh(bare: pa.Array) -> np.ndarray:
        places = (pc.fill_null(pc.index_in(e, listed), len(lexicon)).to_numpy(zero_copy_only=False) for e in _entries(bare))
        return np.max([weights[p] for p in places], axis=0)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(plain_strings(batch.column("text")))
            codes, offsets = words.codes, words.offsets
            bare = _bare(words)
            mixed, plain = _uncovered(bare)
            open_weight, weight = weigh(bare), weigh(plain)
            weight = np.maximum(weight, open_weight)
            letters, capitals, marks = (
                pc.count_substring_regex(words.distinct, p).to_numpy(zero_copy_only=False) for p in (r"\pL", r"\p{Lu}", r"[^\pL\pN]")
            )
            n = np.maximum(np.diff(offsets), 1)
            hit = weight[codes] > 0
            you = np.flatnonzero(pc.is_in(bare, second).to_numpy(zero_copy_only=False)[codes])
            hits, near = np.flatnonzero(hit), np.zeros(len(codes))
            if len(you) and len(hits):
                after = np.minimum(np.searchsorted(you, hits), len(you) - 1)
                owner = words.text_of
                for other in (you[after], you[np.maximum(after - 1, 0)]):
                    near[hits[(np.abs(hits - other) <= NEAR_WORDS) & (owner[hits] == owner[other])]] = 1.0
            strongest = np.zeros(len(offsets) - 1)
            np.maximum.at(strongest, words.text_of[hits], weight[codes][hits])
            n_letters = np.maximum(sums(letters[codes], offsets), 1)
            columns = [
                sums(hit, offsets) / n,
                sums(weight[codes], offsets) / n,
                strongest,
                sums(hit, offsets),
                sums(near, offsets) / n,
                sums(((weight > open_weight) & mixed)[codes], offsets) / n,
                sums(capitals[codes], offsets) / n_letters,
                sums(marks[codes], offsets) / n_letters,
                sums(mixed[codes], offsets) / n,
                np.log1p(np.diff(offsets)),
            ]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c.astype(float)) for c in columns)], ["doc_id", *FEATURES])

    return describe


def learn_lexicon(labelled: DataFrame) -> dict[str, float]:
    """Insults and the words of (text, toxic) most typical of toxic texts, with the lower bound of their log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            words = split_words(plain_strings(batch.column("text")))
            for entries in _entries(_bare(words)):
                coded = entries.dictionary_encode()
                kinds = max(1, len(coded.dictionary))
                pairs = np.unique(words.text_of * kinds + coded.indices.to_numpy()[words.codes])
                toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[pairs // kinds]
                n, bad = (np.bincount(pairs % kinds, w, len(coded.dictionary)).astype(np.int64) for w in (None, toxic))
                yield pa.RecordBatch.from_arrays(
                    [coded.dictionary.cast(pa.string()), pa.array(bad), pa.array(n - bad)], ["word", "bad", "good"]
                )

    total = labelled.agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).first()
    odds = F.log((F.col("bad") + 0.5) / ((total["bad"] or 0) + 1)) - F.log((F.col("good") + 0.5) / ((total["good"] or 0) + 1))
    margin = 3 * F.sqrt(1 / (F.col("bad") + 0.5) + 1 / (F.col("good") + 0.5))
    words = labelled.select("text", "toxic").mapInArrow(count, "word string, bad long, good long").where("word != ''")
    best = words.groupBy("word").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).withColumn("weight", odds - margin)
    learned = {r["word"]: r["weight"] for r in best.where("weight > 0").orderBy(F.desc("weight"), "word").limit(LEXICON_WORDS).collect()}
    return {w: max(INSULT_WEIGHT, learned.get(w, 0.0)) for w in INSULTS} | {w: x for w, x in learned.items() if w not in INSULTS}


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every document (doc_id, text) for toxicity, learning from labels (doc_id, toxic).

    Returns a row per input row: doc_id, held_out (crc32 of the id as text is
    divisible by 5; such labels are never learned from), score from 0 to 1 and
    predicted (1 from 0.5 on). Null and empty texts are scored as texts without
    words; rows without an id are scored, not held out. If the labels to learn from are
    empty or all alike, every score is their mean, or 0; if there are none for the
    calibration, or none but those, all of them fit the trees, whose scores then stay
    as they are. Other columns are ignored.
    """
    fold = F.crc32(F.col("doc_id").cast("string")) % FOLDS
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text"))
    chosen = (
        labels.where("toxic in (0, 1) and doc_id is not null")
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max("toxic").cast("long").alias("toxic"))
        .where(fold != 0)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(LABELLED_ROWS)
    )
    labelled = stored(texts.join(F.broadcast(chosen), "doc_id"), "labelled").repartition(16)
    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    held_out = F.coalesce(fold == 0, F.lit(False)).alias("held_out")
    if share in (0.0, 1.0):
        return texts.select("doc_id", held_out, F.lit(float(share)).alias("score"), F.lit(int(share)).alias("predicted"))
    describe = _features(learn_lexicon(labelled))
    known = stored(labelled.select("doc_id", "text").mapInArrow(describe, FEATURES_TYPE), "features").join(
        F.broadcast(chosen), "doc_id"
    )
    inputs = VectorAssembler(inputCols=FEATURES, outputCol="features")
    for_trees, for_curve = (known.where(part).agg(F.count_distinct("toxic")).first()[0] for part in (fold != 1, fold == 1))
    calibrated = for_trees == 2 and for_curve > 0
    trees = GBTClassifier(labelCol="toxic", maxIter=12, maxDepth=3, stepSize=0.3, seed=7).fit(
        inputs.transform(known.where(fold != 1) if calibrated else known).select("features", "toxic").coalesce(4)
    )
    raw = vector_to_array("probability")[1].alias("raw")
    if not calibrated:
        plain = trees.transform(inputs.transform(texts.mapInArrow(describe, FEATURES_TYPE))).select("doc_id", held_out, raw.alias("score"))
        return plain.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    curve = IsotonicRegression(featuresCol="raw", labelCol="toxic", predictionCol="calibrated").fit(
        trees.transform(inputs.transform(known.where(fold == 1))).select(raw, F.col("toxic").cast("double").alias("toxic")).coalesce(1)
    )
    scored = trees.transform(inputs.transform(texts.mapInArrow(describe, FEATURES_TYPE))).select("doc_id", raw)
    score = F.least(F.lit(1.0), F.greatest(F.lit(0.0), "calibrated")).alias("score")
    return curve.transform(scored).select("doc_id", held_out, score).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
