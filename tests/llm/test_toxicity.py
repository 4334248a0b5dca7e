"""Tests for deobfuscation and toxicity scoring. The insults and obfuscations are synthetic."""

import random
from collections import Counter
from itertools import groupby, product
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from footfall.llm import queries
from footfall.llm.deobfuscation import (
    CharacterModel,
    get_decoding_candidates,
    restore_text,
)
from footfall.llm.tables import read_training_labels
from footfall.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity_model,
    score_toxicity,
)
from tests.helpers import assert_rows_equal, make_df, collect_rows
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    plain_words,
    generate_prose,
    read_table_rows,
)

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "fool"]
OBFUSCATIONS = {
    "1d10t": "idiot",
    "$TUP!D": "stupid",
    "l o s e r": "loser",
    "s.t.u.p.1.d": "stupid",
    "idiooooot": "idiot",
    "foooool": "fool",
    "f00l": "fool",
    "st*pid": "stupid",
    "1 0 5 e r": "loser",
    "l  o  s  e  r": "loser",
    "s - t - u - p - i - d": "stupid",
    "i. d. i. o. t": "idiot",
    "f/o/o/l": "fool",
    "stu\N{ZERO WIDTH SPACE}pid": "stupid",
    "stu pid": "stupid",
    "id io t": "idiot",
    "5tu \t p1d": "stupid",
    "l     o     s     e     r": "loser",
    "f\to\to\tl": "fool",
    "i\nd\r\ni\n\no\nt": "idiot",
    "iddiot": "idiot",
    "ssttuuppiidd": "stupid",
    "ｌｏｓｅｒ": "loser",
}


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    def generate_text(seed: int) -> str:
        insults = random.Random(seed).sample(INSULTS, 2) if seed % 4 == 0 else []
        return " ".join(
            [generate_prose(seed, 20), *insults, generate_prose(-seed - 1, 20)]
        )

    labels_df = make_df(
        spark, [(seed, int(seed % 4 == 0)) for seed in range(400)], LABEL_SCHEMA
    )
    return fit_toxicity_model(
        documents(spark, [(seed, generate_text(seed)) for seed in range(400)]),
        labels_df,
    )


def log_probability(model: CharacterModel, text: str) -> float:
    table = model.log_probabilities.reshape(32, 32, 32, 32)
    total = 0.0
    for is_word, letters in groupby(text, str.isalpha):
        symbols = (
            [0, 0, 0, *(ord(letter) - 96 for letter in letters), 0] if is_word else []
        )
        total += sum(float(table[*symbols[i : i + 4]]) for i in range(len(symbols) - 3))
    return total


def test_character_model_probabilities_sum_to_one(model):
    sums = np.exp(model.characters.log_probabilities).reshape(-1, 32).sum(axis=1)
    assert np.allclose(sums, 1, atol=1e-4)


def test_viterbi_finds_highest_scoring_decoding(model):
    rng = random.Random(0)
    for _ in range(60):
        span = "".join(rng.choices("ooldt10$5 .*", k=6))
        lattice = [
            get_decoding_candidates(character, len(list(run)))
            for character, run in groupby(span)
        ]
        scores = {}
        for path in product(*lattice):
            text = "".join(candidate.text for candidate in path)
            score = sum(edge[1] for edge in path) + log_probability(
                model.characters, text
            )
            scores[text] = max(score, scores.get(text, -np.inf))
        assert scores[model.characters.decode(span)] == pytest.approx(
            max(scores.values())
        )


def test_restores_obfuscated_text_and_preserves_plain_text(spark, model):
    plain = "little green trees!! 2024-01-15, 3.50 a 7 € 😀\nmañana"
    cases = {
        f"You {obfuscated}, Go": f"you {word}, go"
        for obfuscated, word in OBFUSCATIONS.items()
    }
    cases |= OBFUSCATIONS | {plain: plain, None: ""}
    restored_df = restore_text(
        documents(spark, enumerate(cases), "restored"), model.characters
    )
    assert dict(collect_rows(restored_df.select("text", "restored"))) == cases


def test_preserves_plain_word_and_document_boundaries(model):
    texts = [
        "stu",
        "pid",
        "f",
        "o",
        "o",
        "l",
        "a fool \t the\n\nidiot",
        generate_prose(7, 2000).lower(),
    ]
    assert model.characters.restore(pa.array(texts)).to_pylist() == texts


def test_double_letter_fast_path_matches_viterbi_decoding(model):
    words = {
        word
        for word in plain_words(generate_prose(3, 400))
        if len(set(word)) == len(word)
    }
    doubled = [
        word[: i + 1] + word[i:] for word in sorted(words) for i in range(len(word))
    ]
    doubled += ["letter", "village", "green", "fool"]
    restored = model.characters.restore(pa.array(doubled)).to_pylist()
    assert restored == list(map(model.characters.decode, doubled))
    assert restored[-4:] == doubled[-4:] and len(set(restored) & words) > len(words) / 2


def test_detects_single_obfuscated_insult_at_end_of_long_text(model):
    clean = generate_prose(1000, 20_000)
    scores = model.scores(
        pa.array([clean, *(f"{clean} {obfuscated}" for obfuscated in OBFUSCATIONS)])
    )
    assert scores[0] < 0.1 and scores[1:].min() > 0.5


def test_stems_generalize_to_unseen_word_forms(model):
    scores = model.scores(
        pa.array(["such stupidity", "two idiots", "a student's idea"])
    )
    assert (scores > 0.5).tolist() == [True, True, False]


def test_edge_case_rows_are_scored_and_retained(spark, model):
    df = documents(spark, [*EDGE_CASE_ROWS, (1, "what a l0ser")], "score", "is_toxic")
    scored = collect_rows(
        score_toxicity(df, model).select("doc_id", "score", "is_toxic")
    )
    assert len(scored) == len(EDGE_CASE_ROWS) + 1
    assert all(
        0 <= score <= 1 and is_toxic == (doc_id == 1)
        for doc_id, score, is_toxic in scored
    )
    assert_rows_equal(
        drop_toxic(df, model), [(*row, "clash", "clash") for row in EDGE_CASE_ROWS]
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (1, None), (2, "fool"), (None, "idiot")]]
)
def test_no_rows_are_dropped_without_toxic_training_examples(spark, rows):
    source_df = documents(spark, rows, "label", "toxic", "restored")
    model = fit_toxicity_model(
        source_df, make_df(spark, [(1, 0), (2, None), (None, 1)], LABEL_SCHEMA)
    )
    assert_rows_equal(drop_toxic(source_df, model).select("doc_id", "text"), rows)


def test_report_matches_held_out_labels(spark, large_sample_dir):
    rows = collect_rows(queries.document_toxicity(spark, large_sample_dir))
    assert all(held_out == (crc32(b"%d" % id_) % 5 == 0) for id_, held_out, *_ in rows)
    assert all(predicted == (score >= 0.5) for *_, score, predicted in rows)
    predictions = {id_: predicted for id_, held_out, _, predicted in rows if held_out}
    train_ids = {
        row[0] for row in collect_rows(read_training_labels(spark, large_sample_dir))
    }
    assert train_ids.isdisjoint(predictions)

    labels = read_table_rows(large_sample_dir, "labels", "doc_id", "toxic")
    confusion_matrix = Counter(
        (toxic, predictions[id_]) for id_, toxic in labels if id_ in predictions
    )
    assert (
        fmean(predicted for toxic, predicted in confusion_matrix.elements() if toxic)
        > 0.85
    )
    assert (
        fmean(toxic for toxic, predicted in confusion_matrix.elements() if predicted)
        > 0.95
    )
