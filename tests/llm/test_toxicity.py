"""The insults and their obfuscated variants in this module are synthetic test data."""

import zlib
from itertools import product
from random import Random

import pytest

from tests.llm.corpora import (
    collect_row_counts,
    documents,
    make_edge_case_rows,
    generate_prose,
    stored_rows,
)
from tremorlake.llm import queries
from tremorlake.llm.lexicon import Lexicon
from tremorlake.llm.toxicity import SEED_TERMS, learn_lexicon, score_toxicity

LEXICON = Lexicon(
    {"idiot*": 1.0, "loser": 0.5, "trash": 0.25, "shut up": 2.0}, ["trash can"]
)


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


@pytest.mark.parametrize(
    "text, weight",
    [
        ("You IDIOT!", 1.0),
        ("idiotic 1d10t, id!ot", 3.0),
        ("\u0456d\u0456\u043et ｉｄｉｏｔ id\u200biot ídiót 𝐢𝐝𝐢𝐨𝐭", 5.0),
        ("1oser l0$3r loser$$$", 1.5),
        ("ioser closer losers ldiot", 0.0),
        ("Shut,\n up", 2.0),
        ("the trash can is tr4sh", 0.25),
        ("trash cannot", 0.25),
        ("", 0.0),
    ],
)
def test_lexicon_handles_obfuscation_word_boundaries_and_allowlist(text, weight):
    assert LEXICON.weigh(text)[0] == weight


def test_score_decreases_with_text_length_and_edge_case_rows_score_zero(spark):
    rows = [
        (1, "idiot " + generate_prose(1, 20)),
        (2, "idiot " + generate_prose(1, 2000)),
        *make_edge_case_rows(),
    ]
    scores = [
        row[:2] for row in score_toxicity(documents(spark, rows), LEXICON).collect()
    ]
    assert 1 > scores[0][1] > 0.5 > scores[1][1] > 0
    assert scores[2:] == [(doc_id, 0.0) for doc_id, *_ in make_edge_case_rows()]


def test_learns_new_toxic_terms_but_not_benign_words_from_duplicated_text(spark):
    def make_toxic_text(seed):
        return f"{generate_prose(seed, 30)} grubnik{'ao'[seed % 2]} {generate_prose(-seed, 30)} zwarp"

    rows = [
        (n, make_toxic_text(n) if n % 10 == 0 else generate_prose(n, 60))
        for n in range(1, 300)
    ]
    rows += [(n, f"{make_toxic_text(10)} bystander") for n in range(300, 700, 10)]
    label_rows = [(doc_id, int(doc_id % 10 == 0)) for doc_id, _ in rows]
    label_rows += [(None, 1), (907, None), (900, 1), (10, 1), (10, 0)]
    lexicon = learn_lexicon(
        documents(spark, rows + make_edge_case_rows()), labels(spark, label_rows)
    )

    test_rows = [
        (1, make_toxic_text(1000)),
        (2, "you grubniki"),
        (3, "a bystander " + generate_prose(10, 30)),
    ]
    scored_df = score_toxicity(documents(spark, test_rows), lexicon)
    assert set(collect_row_counts(scored_df.filter("score >= 0.5"), "doc_id")) == {
        (1,),
        (2,),
    }


def test_duplicates_of_clean_text_do_not_dilute_quoted_toxic_term_weight(spark):
    def learn_with_duplicates(n_copies):
        rows = [(n, generate_prose(n, 60) + " grubnik" * (n < 30)) for n in range(300)]
        rows += [
            (300 + n, f"{generate_prose(300, 20)} grubnik") for n in range(n_copies)
        ]
        labels_df = labels(spark, [(doc_id, int(doc_id < 30)) for doc_id, _ in rows])
        return learn_lexicon(documents(spark, rows), labels_df)

    lexicon = learn_with_duplicates(1000)
    assert lexicon.weigh("you grubnik")[0] > 0.9
    assert lexicon.weights == learn_with_duplicates(1).weights


def test_lexicon_includes_all_qualifying_terms_without_size_limit(spark):
    toxic_words = [
        "".join(letters) + "grub" for letters in product("abcdefghij", repeat=4)
    ]
    vocab_by_class = [[f"z{word}" for word in toxic_words], toxic_words]
    rows = [
        (n, " ".join(Random(n).sample(vocab_by_class[n % 2], len(toxic_words))))
        for n in range(24)
    ]
    lexicon = learn_lexicon(
        documents(spark, rows), labels(spark, [(n, n % 2) for n, _ in rows])
    )
    assert len(lexicon.weights) == 6 * len(toxic_words) + len(SEED_TERMS)
    assert all(lexicon.weigh(word)[0] > 0 for word in toxic_words)


def test_falls_back_to_seed_terms_when_a_label_class_is_missing(spark):
    empty_df = documents(spark, [])
    assert learn_lexicon(empty_df, labels(spark, [])).weights == SEED_TERMS
    toxic_labels_df = labels(spark, [(907, 1)])
    assert (
        learn_lexicon(documents(spark, make_edge_case_rows()), toxic_labels_df).weights
        == SEED_TERMS
    )
    assert score_toxicity(empty_df, Lexicon({})).isEmpty()


def test_held_out_accuracy_on_sample(spark, sample_dir):
    predictions = {
        row.doc_id: row for row in queries.toxicity_scores(spark, sample_dir).collect()
    }
    assert all(
        row.held_out == (zlib.crc32(b"%d" % doc_id) % 5 == 0)
        for doc_id, row in predictions.items()
    )
    true_labels = stored_rows(sample_dir, "labels", "doc_id", "toxic")
    correct = [
        predictions[doc_id].predicted == toxic
        for doc_id, toxic in true_labels
        if predictions[doc_id].held_out
    ]
    assert sum(correct) > 0.95 * len(correct)
