"""Toxicity scoring with a string-kernel support vector machine trained on labelled sentences.

A sentence takes the maximum score of its words, and a text the maximum of its sentences, so one
insult is not diluted by a long document. Training is therefore a multiple-instance problem (Andrews
et al., 2002): every word of a clean sentence must be negative, but only one word of a toxic
sentence needs to be positive. The kernel matches subsequences, so it also detects insults with
inserted characters.

Labels may apply to sentences or whole documents. All sentences of a clean document are treated as
clean, while a toxic label is assigned to the few sentences with the strongest evidence. Evidence is
pooled across words with a common prefix, so an insult is learned even if each variant is rare.
"""

import json
import random
from collections import Counter
from dataclasses import asdict, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    count_if,
    desc,
    explode,
    explode_outer,
    flatten,
    length,
    lit,
    row_number,
    sequence,
    split,
    substring,
    tanh,
    transform,
    when,
    xxhash64,
)

from closecall.llm.nystroem_svm import WINDOW_SIZE, WordSvm, fit_word_svm
from closecall.llm.pieces import PieceCache
from closecall.llm.toxic_words import clean_text, distinct_words, split_words
from closecall.llm.workers import prepare_workers, get_worker_state
from closecall.session import cut_lineage

MAX_EXAMPLES = 20_000
N_LANDMARKS = 192
SVM_COST = 4.0

MINING_ROUNDS = 2
HARD_NEGATIVES_PER_ROUND = 3000
# Pseudocount of neutral occurrences, so a word must recur in toxic texts to count as evidence.
EVIDENCE_PRIOR = 3
MAX_CANDIDATE_KEYWORDS = 100_000
STEM_LENGTHS = range(4, 9)
KEYWORDS_PER_TEXT = 3
# Minimum fractions of the top evidence score required for a text's first and additional keywords.
FIRST_KEYWORD_MIN_SHARE = 0.5
EXTRA_KEYWORD_MIN_SHARE = 0.75
AUGMENTATIONS_PER_WORD = 8
AUGMENTATION_WEIGHT = 0.04
SCORE_DIGITS = 4


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. It is only a few kilobytes, and scoring requires no shuffle."""

    svm: WordSvm

    def to_json(self) -> str:
        return json.dumps(asdict(self.svm))

    @classmethod
    def from_json(cls, spark: SparkSession, text: str) -> Self:
        """Deserialize a model and prepare the session's workers to run it."""
        fields = json.loads(text)
        prepare_workers(spark)
        return cls(
            WordSvm(
                tuple(fields["landmarks"]), tuple(fields["weights"]), fields["bias"]
            )
        )

    def score(self, text: str | Column) -> Column:
        """Score text from 0 to 1, with the decision boundary at 0.5. Null or no words scores 0."""

        @arrow_udf("double")
        def max_margin(texts: pa.Array) -> pa.Array:
            cache = get_worker_state(
                self,
                lambda: PieceCache(lambda words: pa.array(self.svm.margins(words))),
            )
            vocabulary, indices, offsets = split_words(texts)
            margins = cache.values(vocabulary.cast(pa.large_binary())).to_numpy()
            return pa.array(np.maximum.reduceat(margins[indices], offsets[:-1]))

        return F.round((1 + tanh(max_margin(clean_text(text)))) / 2, SCORE_DIGITS)

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows scoring below `threshold`, unchanged. Duplicates get the same score."""
        return docs.filter(self.score("text") < threshold)


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    n_landmarks: int = N_LANDMARKS,
) -> ToxicityModel:
    """Train on the documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    At most `max_examples` IDs per class are sampled by hash. Null IDs and labels are ignored, and
    an ID with both labels is treated as toxic. If either class has no examples, or no word
    discriminates between the classes, the model flags nothing.
    """
    prepare_workers(docs.sparkSession)
    examples = _sample_labelled_docs(docs, labels, max_examples)
    word_counts = _count_words_by_class(examples)
    sentences = _collect_toxic_sentences(examples, word_counts)
    if not sentences:
        return ToxicityModel(WordSvm())

    clean_words = word_counts.filter(col("n_clean") > 0).select("word", "n_clean")
    hard_negatives = dict(
        clean_words.orderBy(xxhash64("word")).take(HARD_NEGATIVES_PER_ROUND)
    )
    negatives = dict(hard_negatives)
    svm = _fit_word_svm(
        Counter(s.witness for s in sentences),
        negatives,
        list(hard_negatives),
        n_landmarks,
    )
    for _ in range(MINING_ROUNDS):
        hard_negatives = _mine_hard_negatives(clean_words, svm)
        negatives |= hard_negatives
        svm = _fit_word_svm(
            _count_top_toxic_words(sentences, svm),
            negatives,
            list(hard_negatives),
            n_landmarks,
        )
    return ToxicityModel(svm)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    deduplicated_labels = (
        labels.filter(col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.max(col("toxic").cast("boolean")).alias("toxic"))
    )
    toxic_sample, clean_sample = (
        deduplicated_labels.filter(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(max_examples)
        for label in (True, False)
    )
    sampled_labels = broadcast(toxic_sample.union(clean_sample))
    return cut_lineage(docs.select("doc_id", "text").join(sampled_labels, "doc_id"))


def _training_words(text: str) -> Column:
    """Return a text's words, splitting long ones into the sliding windows used for scoring."""
    stride = WINDOW_SIZE // 2

    def split_into_windows(word: Column) -> Column:
        starts = sequence(lit(1), length(word) - stride, lit(stride))
        windows = transform(starts, lambda start: substring(word, start, WINDOW_SIZE))
        return when(length(word) > WINDOW_SIZE, windows).otherwise(array(word))

    return flatten(transform(distinct_words(text), split_into_windows))


def _count_words_by_class(examples: DataFrame) -> DataFrame:
    """Count the toxic and clean examples that contain each word."""
    words = examples.select("toxic", explode(_training_words("text")).alias("word"))
    return cut_lineage(
        words.groupBy("word").agg(
            count_if("toxic").alias("n_toxic"), count_if(~col("toxic")).alias("n_clean")
        )
    )


def _select_candidate_keywords(
    word_counts: DataFrame, toxic_to_clean_ratio: float
) -> DataFrame:
    """Return up to `MAX_CANDIDATE_KEYWORDS` keywords with the strongest evidence of toxicity.

    `witness` is the keyword and `share` is its evidence as a fraction of the top score. A word that
    is overrepresented in toxic texts takes the maximum of its own evidence and that of its stems.
    """
    excess_toxic = col("n_toxic") - col("n_clean") * toxic_to_clean_ratio
    evidence = (
        excess_toxic / (col("n_toxic") + col("n_clean") + EVIDENCE_PRIOR)
    ).alias("evidence")
    prefixes = array_distinct(array(*(substring("word", 1, n) for n in STEM_LENGTHS)))
    word_stems = word_counts.withColumn("stem", explode(prefixes))
    stem_evidence = (
        word_stems.groupBy("stem")
        .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
        .filter(excess_toxic > 0)
        .select("stem", evidence)
    )
    pooled_evidence = (
        word_stems.filter(excess_toxic > 0)
        .join(stem_evidence, "stem")
        .select("word", "evidence")
    )
    word_evidence = word_counts.filter(excess_toxic > 0).select("word", evidence)
    scored_words = (
        word_evidence.union(pooled_evidence)
        .groupBy("word")
        .agg(F.max("evidence").alias("evidence"))
    )
    top_words = cut_lineage(
        scored_words.orderBy(desc("evidence"), "word").limit(MAX_CANDIDATE_KEYWORDS)
    )
    max_evidence = top_words.agg(F.max("evidence")).first()[0] or 1
    share = col("evidence") / max_evidence
    return top_words.select(col("word").alias("witness"), share.alias("share"))


def _collect_toxic_sentences(examples: DataFrame, word_counts: DataFrame) -> list[Row]:
    """Collect the top keywords of each toxic document, each with a sentence that contains it.

    Rows hold the keyword as `witness` and the sentence as `words`. Keywords with weak evidence are
    unreliable and are dropped, so a document may yield no rows.
    """
    class_counts = dict(examples.groupBy("toxic").count().collect())
    if len(class_counts) < 2:
        return []
    keywords = _select_candidate_keywords(
        word_counts, class_counts[True] / class_counts[False]
    ).filter(col("share") >= FIRST_KEYWORD_MIN_SHARE)
    sentences = (
        examples.filter("toxic")
        .select("doc_id", explode(split("text", r"[.!?]\s|\n")).alias("sentence"))
        .select("doc_id", _training_words("sentence").alias("words"))
    )
    keyword_rank = row_number().over(
        Window.partitionBy("doc_id").orderBy(desc("share"), "witness")
    )
    # A plain explode would add a filter that reruns the word-splitting UDF in extra Python workers.
    return (
        sentences.withColumn("witness", explode_outer("words"))
        .join(broadcast(keywords), "witness")
        .groupBy("doc_id", "witness", "share")
        .agg(F.max("words").alias("words"))
        .withColumn("place", keyword_rank)
        .filter(col("place") <= KEYWORDS_PER_TEXT)
        .filter((col("place") == 1) | (col("share") >= EXTRA_KEYWORD_MIN_SHARE))
        .select("witness", "words")
        .collect()
    )


def _count_top_toxic_words(sentences: list[Row], svm: WordSvm) -> Counter[str]:
    """Count how often each word has the highest margin in a toxic sentence."""
    vocabulary = sorted({word for sentence in sentences for word in sentence.words})
    margins = dict(zip(vocabulary, svm.margins(vocabulary), strict=True))
    return Counter(max(sentence.words, key=margins.get) for sentence in sentences)


def _mine_hard_negatives(clean_words: DataFrame, svm: WordSvm) -> dict[str, int]:
    """Return the counts of the clean words that `svm` scores as most toxic, highest first."""

    @arrow_udf("double")
    def compute_margins(words: pa.Array) -> pa.Array:
        return pa.array(svm.margins(words.to_pylist()).round(SCORE_DIGITS))

    scored_words = clean_words.withColumn("margin", compute_margins("word")).orderBy(
        desc("margin"), "word"
    )
    return {
        row.word: row.n_clean for row in scored_words.take(HARD_NEGATIVES_PER_ROUND)
    }


def _fit_word_svm(
    keyword_counts: Counter[str],
    negatives: dict[str, int],
    hard_negatives: list[str],
    n_landmarks: int,
) -> WordSvm:
    """Fit the SVM, using the most frequent keywords and the hard negatives as landmarks."""
    ranked_keywords = sorted(
        keyword_counts, key=lambda word: (-keyword_counts[word], word)
    )
    landmarks = list(
        dict.fromkeys([*ranked_keywords[: n_landmarks * 3 // 4], *hard_negatives])
    )[:n_landmarks]
    positives = Counter()
    for word in ranked_keywords:
        positives[word] += SVM_COST * keyword_counts[word]
        for variant in _augment_spelling(word):
            positives[variant] += SVM_COST * keyword_counts[word] * AUGMENTATION_WEIGHT
    return fit_word_svm(
        positives, {word: SVM_COST * n for word, n in negatives.items()}, landmarks
    )


def _augment_spelling(word: str) -> list[str]:
    """Generate variants with a doubled character or inserted `*` to widen a word's margin."""
    rng = random.Random(word)
    positions = rng.sample(
        range(1, len(word) + 1), min(len(word), AUGMENTATIONS_PER_WORD // 2)
    )
    return [
        word[:pos] + char + word[pos:]
        for pos in positions
        for char in (word[pos - 1], "*")
    ]
