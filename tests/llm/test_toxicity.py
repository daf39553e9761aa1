"""Tests for text deobfuscation and toxicity classification, including held-out accuracy."""

import math
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from reelyard.llm import char_model, deobfuscation, toxicity
from reelyard.llm.char_model import WORD_START, CharModel, fit_char_model
from reelyard.llm.labels import is_held_out
from reelyard.llm.noisy_or import fit_weights
from reelyard.llm.tables import read_table
from reelyard.operators.frames import literal_frame
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_prose

# These insults and their obfuscated variants are synthetic test data.
INSULTS = ("dimwit", "oaf", "nitwit")
OBFUSCATED_INSULTS = (
    "d1mw1t,D!MW!T!!,d i m w i t.,n.i.t.w.i.t,diiiimwiiit,0@f,n 1 7 w i t".split(",")
)


def _make_text(n):
    return f"{random_prose(n, 20)} {INSULTS[n // 4 % 3] if n % 4 == 0 else ''} {random_prose(n + 1000, 20)}"


@pytest.fixture(scope="module")
def corpus(spark):
    labels = [(n, int(n % 4 == 0)) for n in range(240)] + [(1, None), (None, 1), (4, 1)]
    docs_df = documents(spark, [(n, _make_text(n)) for n in range(240)])
    return docs_df, literal_frame(spark, labels, "doc_id bigint, toxic int")


@pytest.fixture(scope="module")
def model(corpus):
    return toxicity.fit_toxicity(*corpus)


def test_char_model_counts_ngrams_of_all_words(spark):
    fitted_model = fit_char_model(
        documents(spark, enumerate(["Ab, ab—é", None, "abc b 𠀀𠀁", "AB"]))
    )
    padded_words = [
        f"{WORD_START}{word} " for word in ("ab", "ab", "é", "abc", "b", "𠀀𠀁", "ab")
    ]
    expected = CharModel(
        Counter(word[i : i + 4] for word in padded_words for i in range(len(word) - 3))
    )
    for context, char in product(
        (WORD_START, "  a", " ab", "abc", "xyz"), "abcé z𠀀𠀁"
    ):
        assert fitted_model.cost(context, char) == expected.cost(context, char)
    probabilities = [math.exp(-fitted_model.cost(" ab", char)) for char in "abcé 𠀀𠀁"]
    assert sum(probabilities) == pytest.approx(1, abs=0.02)


def test_restores_obfuscated_words_and_only_lowercases_plain_text(model):
    plain_texts = [random_prose(5000), "in 2024, 1 2 3 go", ""]
    restored = model.restorer.restore(
        pa.array([*OBFUSCATED_INSULTS, *plain_texts])
    ).to_pylist()
    expected = ["dimwit", "dimwit!!", "dimwit.", "nitwit", "dimwit", "oaf", "nitwit"]
    assert restored == expected + [text.lower() for text in plain_texts]


def test_collapses_repeated_letters_in_any_script(spark):
    # These insults and their obfuscated variants are synthetic test data.
    plain = ["réeuxment", "дурлик", "βλόκος"]
    elongated = ["rééééeuxment", "ДУУУРЛИК", "βλόόόκος"]
    deobfuscator = deobfuscation.Deobfuscator(
        fit_char_model(documents(spark, enumerate(plain * 20)))
    )
    assert deobfuscator.restore(pa.array([*elongated, *plain])).to_pylist() == plain * 2


@pytest.mark.parametrize("seen", ["d1mw1t", "b4k3l0", "ra$$e", "t*r", "z.a.1", "1oo"])
def test_viterbi_finds_lowest_cost_path(model, seen):
    def compute_path_cost(path):
        context, total = WORD_START, 0
        for candidate, channel_cost in path:
            context, model_cost = model.restorer._step(context, candidate)
            total += channel_cost + model_cost
        return total

    best_path = min(product(*deobfuscation._build_lattice(seen)), key=compute_path_cost)
    assert model.restorer.decode(seen) == "".join(
        candidate for candidate, _ in best_path[:-1]
    )


def test_detects_single_obfuscated_insult_at_end_of_text(spark, model):
    toxic_texts = [
        f"{random_prose(n, 30_000 if n == 0 else 30)} {insult}"
        for n, insult in enumerate(OBFUSCATED_INSULTS)
    ]
    clean_texts = [
        *EDGE_CASE_TEXTS,
        random_prose(7000, 30_000),
        "a" * 20_000,
        "*" * 100_000 + "note",
    ]
    rows = [
        *((1, text) for text in toxic_texts),
        *((0, text) for text in clean_texts),
        (None, "oaf"),
    ] * 2
    scored_rows = toxicity.score_toxicity(documents(spark, rows), model).collect()
    assert len(scored_rows) == len(rows)
    assert all(
        0 <= row.score <= 1 and (row.score >= 0.5) == (row.doc_id != 0)
        for row in scored_rows
    )


def test_near_duplicates_of_long_toxic_text_do_not_displace_other_terms(spark):
    # 12,500 synthetic words, none of which shares a prefix with a word in the other texts.
    long_text = " ".join(
        map("".join, product("cfghj", "aeiou", "hjklm", "aeiou", "npqrs", "wxyz"))
    )
    near_duplicates = [(n, f"{long_text} {n}") for n in range(1000, 1150)]
    docs_df = documents(
        spark, [*((n, _make_text(n)) for n in range(720)), *near_duplicates]
    )
    labels = [(n, int(n % 4 == 0)) for n in range(720)] + [
        (n, 1) for n, _ in near_duplicates
    ]
    fitted_model = toxicity.fit_toxicity(
        docs_df, literal_frame(spark, labels, "doc_id bigint, toxic int")
    )
    scores, _ = fitted_model.score(pa.array([*INSULTS, random_prose(5000)]))
    assert (scores >= toxicity.THRESHOLD).tolist() == [True, True, True, False]
    assert fitted_model.score(pa.array([long_text]))[1].to_pylist() == [[]]


def test_scores_match_reference_noisy_or(spark, model):
    term_probs = dict(zip(model.terms.to_pylist(), model.chances, strict=True))
    term_probs |= {"bake*": 0.1, "*lomi": 0.2, "dimwi*": 0.3}
    terms = pa.array(list(term_probs), pa.large_string())
    probs = np.array(list(term_probs.values()))
    extended_model = toxicity.ToxicityModel(model.restorer, terms, probs, 0.05)
    docs_df = documents(
        spark,
        enumerate(
            [*map(_make_text, range(300, 340)), *OBFUSCATED_INSULTS, *EDGE_CASE_TEXTS]
        ),
    )
    scores = dict(
        toxicity.score_toxicity(docs_df, extended_model)["doc_id", "score"].collect()
    )
    for doc_id, text in toxicity.deobfuscate_texts(docs_df, model.restorer).collect():
        matched_terms = (
            t for t in term_probs if re.search(rf"\b{t}\b".replace("*", r"\w*"), text)
        )
        assert scores[doc_id] == pytest.approx(
            1 - 0.95 * math.prod(1 - term_probs[t] for t in matched_terms)
        )


def test_fit_weights_recovers_true_probabilities():
    rng = np.random.default_rng(1)
    true_probs = np.array([0.9, 0.5, 0.2, 0.0])
    has_term = rng.random((20_000, 4)) < 0.3
    is_toxic = (has_term & (rng.random(has_term.shape) < true_probs)).any(axis=1)
    negative_counts = has_term[~is_toxic].sum(axis=0)
    weights = fit_weights(
        *np.nonzero(has_term[is_toxic]), np.ones(is_toxic.sum()), negative_counts
    )
    assert 1 - np.exp(-weights) == pytest.approx(true_probs, abs=0.02)


def test_detects_insults_despite_punctuation_and_invisible_characters(model):
    # These examples are synthetic test data.
    texts = ["you “oaf”", "«dimwit»", "¡nitwit!", "you—oaf", "you\u00a0dimwit", "oaf🎬"]
    texts += ["(d i m w i t)", '"n i t w i t"', "\u200b".join("dimwit"), "nit\u00adwit"]
    assert (model.score(pa.array(texts))[0] >= toxicity.THRESHOLD).all()


def test_restores_rare_word_among_many_frequent_ngrams(spark):
    letters = [chr(0x4E00 + n) for n in range(50)]
    frequent_text = " ".join(map("".join, product(letters, repeat=3))) + " 1" * 50
    docs_df = documents(spark, enumerate([frequent_text, frequent_text, "dimwit"]))
    fitted_model = toxicity.fit_toxicity(
        docs_df, literal_frame(spark, [], "doc_id bigint, toxic int")
    )
    restored_df = toxicity.deobfuscate_texts(
        documents(spark, [(1, OBFUSCATED_INSULTS[0])]), fitted_model.restorer
    )
    assert restored_df.first().text == "dimwit"


@pytest.mark.parametrize("shared_bytes", [0, 1 << 20])
def test_table_backed_model_matches_in_memory_model(
    spark, corpus, model, monkeypatch, shared_bytes
):
    monkeypatch.setattr(char_model, "GRAMS_IN_MEMORY", 0)
    monkeypatch.setattr("reelyard.llm.table_decoding.GROUP_BYTES", 64)
    monkeypatch.setattr("reelyard.llm.table_decoding.SHARED_BYTES", shared_bytes)
    texts = [
        *OBFUSCATED_INSULTS,
        *EDGE_CASE_TEXTS,
        f"{random_prose(1)} b4k3l0 t*r z.a.1 {OBFUSCATED_INSULTS[2]}",
        "*" * 99 + "a",
    ]
    docs_df = documents(spark, [*enumerate(texts), (None, OBFUSCATED_INSULTS[0])] * 2)

    def collect_results(fitted_model):
        restored_df = toxicity.deobfuscate_texts(docs_df, fitted_model.restorer)
        return [
            Counter(df.collect())
            for df in (restored_df, toxicity.drop_toxic(docs_df, fitted_model))
        ]

    table_model = toxicity.fit_toxicity(*corpus)
    assert table_model.terms == model.terms and collect_results(
        table_model
    ) == collect_results(model)
    full_char_model = CharModel.from_entries(table_model.restorer.entries.toArrow())
    for ngram in deobfuscation.get_lattice_ngrams(OBFUSCATED_INSULTS):
        assert full_char_model.cost(
            ngram[:-1], ngram[-1]
        ) == model.restorer._model.cost(ngram[:-1], ngram[-1])


def test_held_out_labels_are_excluded_from_training(corpus):
    docs_df, labels_df = corpus
    fitted_model = toxicity.fit_toxicity(docs_df, labels_df.where(is_held_out()))
    assert {
        row.score for row in toxicity.score_toxicity(docs_df, fitted_model).collect()
    } == {0}


def test_held_out_accuracy_on_sample_data(spark, sample_data):
    source = str(sample_data / "sf0.1")
    docs_df, labels_df = (
        read_table(spark, source, name) for name in ("documents", "labels")
    )
    fitted_model = toxicity.fit_toxicity(docs_df, labels_df)
    scored_df = toxicity.score_toxicity(
        docs_df.where(is_held_out()), fitted_model
    ).join(labels_df, "doc_id")
    confusion_matrix = Counter(
        (row.toxic, row.score >= toxicity.THRESHOLD) for row in scored_df.collect()
    )
    assert confusion_matrix[1, 1] >= 0.92 * (
        confusion_matrix[1, 1] + confusion_matrix[1, 0]
    )
    assert confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    standalone_insults = [
        "scum",
        "you “idiot”",
        "(i d i o t)",
        "l0$er",
        "m\u200bo\u200br\u200bo\u200bn",
    ]
    assert (
        fitted_model.score(pa.array(standalone_insults))[0] >= toxicity.THRESHOLD
    ).all()
