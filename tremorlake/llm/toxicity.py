"""Toxicity scoring by weighted term density, and lexicon learning from labeled documents."""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count_if,
    exp,
    explode,
    left,
    lit,
    split,
    try_divide,
    when,
)

from tremorlake.llm.lexicon import PREFIX_WILDCARD, Lexicon, tokenize_and_normalize
from tremorlake.llm.texts import chunk_texts, map_texts, utf8
from tremorlake.workspace import staged

# Common English insults, weighted from 0 to 1. These provide a baseline when there are no labels.
SEED_TERMS = {
    "asshole*": 1.0,
    "bastard*": 0.8,
    "cretin*": 1.0,
    "dumbass*": 1.0,
    "go to hell": 1.0,
    "idiot*": 1.0,
    "imbecile*": 1.0,
    "kill yourself": 1.0,
    "moron*": 1.0,
    "scumbag*": 1.0,
    "shut up": 0.6,
    "stupid": 0.7,
}

# Allowlist of harmless phrases that contain a word often used as an insult.
EXCEPTIONS = (
    "bastard file",
    "clown fish",
    "idiot light",
    "idiot proof",
    "keep it simple stupid",
    "pathetic fallacy",
    "shut up shop",
    "soap scum",
    "take out the trash",
    "trash bag",
    "trash can",
)

TOXIC_DENSITY = 0.005
MAX_BROADCAST_LABELS = 5_000_000

# Added to each word count so that one low-weight match does not flag a short text as toxic.
_SMOOTHING_WORDS = 100
_STEM_LENGTHS = range(4, 9)
_MAX_TERM_LENGTH = 60
_PRIOR_ODDS = 1e-3
_NOISE_RATE = 0.02
_MIN_WEIGHT = 0.05
_COUNT_CHUNK_BYTES = 8 << 20
_LEXICON_HITS_TYPE = pa.struct(
    [
        ("weight", pa.float64()),
        ("n_words", pa.int64()),
        ("terms", pa.list_(pa.string())),
    ]
)


def score_toxicity(
    docs: DataFrame, lexicon: Lexicon, toxic_density: float = TOXIC_DENSITY
) -> DataFrame:
    """Return `doc_id`, `score`, total match `weight`, `n_words` and matched `terms` for each row.

    The score increases from 0 towards 1 with the weight per word, reaching 0.5 at `toxic_density`.
    It depends only on the text, so null ids and duplicate rows are kept. Null or empty text scores 0.
    """
    lexicon_hits = map_texts(
        "text",
        lambda text: lexicon.weigh(text.decode(errors="replace")),
        _LEXICON_HITS_TYPE,
    )
    odds = (col("weight") / (col("n_words") + _SMOOTHING_WORDS) / toxic_density) ** 2
    return (
        docs.select("doc_id", lexicon_hits.alias("weighed"))
        .select("doc_id", "weighed.*")
        .select("doc_id", (odds / (1 + odds)).alias("score"), *_LEXICON_HITS_TYPE.names)
    )


def learn_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_terms: Mapping[str, float] = SEED_TERMS,
    exceptions: Iterable[str] = EXCEPTIONS,
) -> Lexicon:
    """Extend `seed_terms` with words and stems that occur almost exclusively in toxic documents.

    `labels` has `doc_id` and `toxic` (0 or 1). All labeled documents are used and every qualifying
    term is kept. Null labels and ids are ignored, and documents with conflicting labels are treated
    as toxic. If either class has no words, the lexicon contains only the seed terms.
    """
    contexts = _join_labels(docs, labels).mapInArrow(
        _word_contexts, "word string, befores string, toxic boolean"
    )
    # Count each word once per class and preceding word so duplicate text does not inflate counts.
    word_counts = (
        contexts.repartition("word")
        .select("word", "toxic", explode(split("befores", " ")))
        .distinct()
        .groupBy("word")
        .agg(count_if("toxic").alias("uses"), count_if(~col("toxic")).alias("clean"))
    )
    with staged(word_counts) as word_counts:
        toxic_total, clean_total = word_counts.agg(
            F.sum("uses"), F.sum("clean")
        ).first()
        if not toxic_total or not clean_total:
            return Lexicon(seed_terms, exceptions)
        term_weights = _compute_term_weights(
            word_counts, toxic_share=toxic_total / (toxic_total + clean_total)
        )
        learned_terms = dict(term_weights.collect())
    return Lexicon({**learned_terms, **seed_terms}, exceptions)


def _join_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    doc_labels = (
        labels.filter(col("toxic").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    should_broadcast = labels.count() <= MAX_BROADCAST_LABELS
    texts = docs.select("doc_id", utf8("text").alias("text"))
    return texts.join(
        doc_labels.hint("broadcast" if should_broadcast else "shuffle_hash"), "doc_id"
    )


def _word_contexts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word with its distinct preceding words (space-delimited), per class and chunk."""
    for batch in batches:
        for is_toxic in (False, True):
            class_mask = batch["toxic"].to_numpy(zero_copy_only=False) == is_toxic
            for texts in chunk_texts(
                batch["text"].filter(class_mask), _COUNT_CHUNK_BYTES
            ):
                contexts = defaultdict(list)
                for text in texts:
                    words = tokenize_and_normalize(text.decode(errors="replace"))
                    for word, preceding_word in zip(words, ["", *words]):
                        contexts[word].append(preceding_word)
                if contexts:
                    preceding_words = [
                        " ".join(dict.fromkeys(context))
                        for context in contexts.values()
                    ]
                    columns = [
                        list(contexts),
                        preceding_words,
                        pa.repeat(is_toxic, len(contexts)),
                    ]
                    yield pa.record_batch(columns, ["word", "befores", "toxic"])


def _compute_term_weights(word_counts: DataFrame, toxic_share: float) -> DataFrame:
    """Weight each word and stem by its probability of being abusive and its specificity to toxic text.

    The model assumes that neutral terms occur in toxic text at the base rate, and abusive terms occur
    in clean text only as noise. The posterior odds of the two hypotheses are computed from the counts.
    """
    word = col("word")
    stems = (
        when(
            F.length(word) >= length,
            concat(left(word, lit(length)), lit(PREFIX_WILDCARD)),
        )
        for length in _STEM_LENGTHS
    )
    candidate_terms = array_compact(
        array(when(F.length(word) <= _MAX_TERM_LENGTH, word), *stems)
    )
    toxic_count = F.sum("uses")
    clean_count = F.sum("clean")
    log_odds = (
        math.log(_PRIOR_ODDS)
        + toxic_count * math.log((1 - _NOISE_RATE) / toxic_share)
        + clean_count * math.log(_NOISE_RATE / (1 - toxic_share))
    )
    expected_to_observed_ratio = try_divide(
        clean_count * toxic_share / (1 - toxic_share), toxic_count
    )
    return (
        word_counts.withColumn("term", explode(candidate_terms))
        .groupBy("term")
        .agg(((1 - expected_to_observed_ratio) / (1 + exp(-log_odds))).alias("weight"))
        .filter(col("weight") >= _MIN_WEIGHT)
    )
