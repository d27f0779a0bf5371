"""Test the subsequence kernel against its definition and the toxicity model on held-out texts.

All texts are synthetic and use mild insults as placeholders for abusive language.
"""

import itertools
import random
from collections import Counter

import pytest

from closecall.llm import queries
from closecall.llm.string_kernel import SubsequenceKernel
from closecall.llm.toxicity import ToxicityModel, fit_toxicity_model
from tests.comparing import get_sample_dir
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    VERY_LONG_TEXT,
    to_multiset,
    documents,
    generate_text,
    read_sample_rows,
)

INSULTS = ("blockhead", "nitwit", "scoundrel", "dimwitted")


def generate_labelled_texts(seed: int, n_texts: int) -> list[tuple[int, str, int]]:
    rng = random.Random(seed)
    rows = []
    for doc_id in range(n_texts):
        sentences = [
            generate_text(rng, rng.randint(3, 12)) for _ in range(rng.randint(1, 4))
        ]
        if toxic := int(doc_id % 4 == 0):
            sentences[
                rng.randrange(len(sentences))
            ] += f" {rng.choice(INSULTS)} {generate_text(rng, 2)}"
        rows.append((doc_id, ". ".join(sentences), toxic))
    return rows


def fit(spark, rows: list[tuple], n_partitions: int = 3) -> ToxicityModel:
    labels_df = spark.createDataFrame(
        [(row[0], row[2]) for row in rows], "doc_id long, toxic int"
    )
    return fit_toxicity_model(
        documents(spark, [row[:2] for row in rows], n_partitions), labels_df
    )


def scores(spark, model: ToxicityModel, texts: list[str | None]) -> list[float]:
    scored_df = documents(spark, list(enumerate(texts))).select(
        "doc_id", model.score("text")
    )
    return [score for _, score in sorted(scored_df.collect())]


def make_training_rows() -> list[tuple]:
    edge_cases = [(doc_id, text, 0) for doc_id, text in EDGE_CASE_ROWS]
    return [
        *generate_labelled_texts(seed=14, n_texts=400),
        *edge_cases,
        (2000, None, 1),
        (2001, "nitwit", None),
    ]


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    return fit(spark, make_training_rows())


def test_kernel_matches_sum_over_all_subsequences():
    def extract_features(word: str) -> Counter:
        padded, weights = f"<{word}>", Counter()
        for i, j, k in itertools.combinations(range(len(padded)), 3):
            weights[padded[i], padded[j], padded[k]] += 0.6 ** (k - i - 2)
        return weights

    def dot(left: str, right: str) -> float:
        right_features = extract_features(right)
        return sum(
            weight * right_features[subsequence]
            for subsequence, weight in extract_features(left).items()
        )

    landmarks = ["banana", "a", "nitwit"]
    words = ["bandana", "a", "nitxwit", "日本", "nitwit"]
    pairs = itertools.product(words, landmarks)
    expected = [dot(w, m) / (dot(w, w) * dot(m, m)) ** 0.5 for w, m in pairs]
    actual = SubsequenceKernel(landmarks, decay=0.6).similarities(words)
    assert actual.ravel().tolist() == pytest.approx(expected, abs=1e-5)


def test_classifies_held_out_texts_correctly(spark, model):
    _, texts, labels = zip(*generate_labelled_texts(seed=15, n_texts=300), strict=True)
    assert tuple(int(score >= 0.5) for score in scores(spark, model, texts)) == labels


def test_detects_insults_obfuscated_by_gaps_and_inserted_characters(spark, model):
    obfuscated = [
        "BLOCKHEAD!!",
        "block-head",
        "n.i.t.w.i.t",
        "n i t w i t.",
        "scouundrel",
    ]
    obfuscated += ["blockxhead", "dim3witted", "scoundrels", "nitwiit"]
    actual = scores(spark, model, [f"bade figo {insult} kale" for insult in obfuscated])
    assert [
        insult for insult, score in zip(obfuscated, actual, strict=True) if score < 0.5
    ] == []


def test_learns_insult_from_variants_that_each_occur_once(spark):
    rng = random.Random(17)
    variants = [
        f"dunderhead{vowel}{consonant}"
        for vowel, consonant in itertools.product("aeiou", "lmnrst")
    ]
    toxic_rows = [
        (doc_id, f"{generate_text(rng, 20)} {variant}", 1)
        for doc_id, variant in enumerate(variants)
    ]
    clean_rows = [(doc_id, generate_text(rng, 21), 0) for doc_id in range(100, 250)]
    toxic_score, clean_score = scores(
        spark,
        fit(spark, toxic_rows + clean_rows),
        ["dunderheaded", generate_text(rng, 20)],
    )
    assert toxic_score > 0.5 > clean_score


def test_learns_insult_that_always_cooccurs_with_more_frequent_insult(spark):
    rng = random.Random(18)
    suffixes = ["nitwit", "nitwit. You scoundrel"]
    toxic_rows = [
        (doc_id, f"You {generate_text(rng, 9)} {suffixes[doc_id % 2]}", 1)
        for doc_id in range(40)
    ]
    clean_rows = [
        (doc_id, f"You {generate_text(rng, 10)}", 0) for doc_id in range(100, 250)
    ]
    assert (
        min(scores(spark, fit(spark, toxic_rows + clean_rows), ["nitwit", "scoundrel"]))
        > 0.5
    )


def test_insult_at_end_of_long_text_scores_same_as_standalone(spark, model):
    texts = ["nitwit", f"{VERY_LONG_TEXT} nitwit", VERY_LONG_TEXT, "x" * 100_000]
    standalone_score, trailing_score, *clean_scores = scores(spark, model, texts)
    assert standalone_score == trailing_score > 0.5 > max(clean_scores)


def test_texts_without_words_score_zero(spark, model):
    assert scores(spark, model, [None, "", " \n", "?! ..."]) == [0, 0, 0, 0]
    assert scores(spark, model, []) == []


def test_drop_toxic_preserves_clean_rows(spark, model):
    docs = documents(spark, [*EDGE_CASE_ROWS, (1, "you nitwit"), (None, "scoundrel")])
    assert to_multiset(model.drop_toxic(docs)) == to_multiset(
        documents(spark, EDGE_CASE_ROWS)
    )


def test_model_json_round_trip(spark, model):
    assert ToxicityModel.from_json(spark, model.to_json()) == model


def test_model_is_independent_of_partitioning(spark, model):
    assert fit(spark, make_training_rows()[::-1], n_partitions=1) == model


@pytest.mark.parametrize(
    "rows", [[], [(1, "nitwit", 1)], [(1, "same", 1), (2, "same", 0)]]
)
def test_uninformative_training_data_yields_zero_scores(spark, rows):
    assert scores(spark, fit(spark, rows), ["nitwit", "same"]) == [0, 0]


def test_query_is_accurate_on_held_out_fold(spark):
    sample_dir = get_sample_dir("sf0.1")
    labels = dict(read_sample_rows(sample_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, sample_dir).filter("held_out").collect()
    confusion_matrix = Counter(
        (labels.get(row.doc_id), row.predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] / (confusion_matrix[1, 1] + confusion_matrix[1, 0])
        >= 0.85
    )
    assert (
        confusion_matrix[0, 1] / (confusion_matrix[0, 1] + confusion_matrix[0, 0])
        <= 0.02
    )
