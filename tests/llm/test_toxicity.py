"""Tests for toxicity scoring. The insults and their obfuscated spellings are made up for the tests."""

import random

import pytest

from ratehouse.llm.folding import fold_text
from ratehouse.llm.queries import toxicity_scores
from ratehouse.llm.toxicity import (
    SEED_LEXICON,
    Lexicon,
    drop_toxic,
    learn_lexicon,
    score_toxicity,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    add_conflicting_columns,
)
from tests.rows import make_df, values


def make_labels_df(rows):
    return make_df("doc_id bigint, toxic int", rows)


@pytest.mark.parametrize(
    "spelling",
    [
        "STUPID!!!",
        "5tup1d",
        "$tup!d",
        "ѕтuріd",
        "ｓｔｕｐｉｄ",
        "stu\u200bpid",
        "𝐬𝐭𝐮𝐩𝐢𝐝",
        "stupid$$$",
    ],
)
def test_obfuscated_spellings_are_normalized(spelling):
    assert fold_text(spelling) == fold_text("stupid") == " stupid "
    score, terms = SEED_LEXICON.judge(f"you are {spelling}")
    assert score > 0.5
    assert terms == ["stupid"]


def test_term_densities_match_brute_force_counts():
    rng = random.Random(1)
    lexicon = Lexicon({"ab": 1, "ba*": 1, "a b": 1}, exceptions=["ab c", "c a b"])
    for _ in range(200):
        words = rng.choices(
            ["a", "b", "c", "ab", "aba", "ba", "bab"], k=rng.randint(0, 20)
        )
        trigrams = list(zip(["", *words], words, [*words[1:], ""]))
        counts = [
            sum(word == "ab" and next_word != "c" for _, word, next_word in trigrams),
            sum(word.startswith("ba") for word in words),
            sum(
                (word, next_word) == ("a", "b") and prev_word != "c"
                for prev_word, word, next_word in trigrams
            ),
        ]
        expected = {
            term: 100 * count / (len(words) + 100)
            for term, count in enumerate(counts)
            if count
        }
        assert lexicon.densities(", ".join(words)) == expected


def test_exception_phrase_suppresses_only_matches_within_it():
    assert SEED_LEXICON.judge("an idiot-proof plug")[1] == []
    assert SEED_LEXICON.judge("an idiot-proof plug, you idiot")[1] == ["idiot*"]


def test_single_insult_scores_lower_in_longer_text():
    scores = [
        SEED_LEXICON.judge(generate_text(1, n_words) + " moron")[0]
        for n_words in (5, 100, 5000)
    ]
    assert scores[0] > 0.5 > scores[1] > scores[2] > SEED_LEXICON.judge("")[0] > 0


def test_learns_new_toxic_terms_but_not_benign_words_in_duplicated_text(spark):
    clean = [generate_text(n, 80) for n in range(300)]
    toxic = [
        f"{generate_text(-n, 80)} grawlix{'aeo'[n % 3]} nittle" for n in range(1, 30)
    ]
    duplicates = [
        f"grawlixa {' '.join(f'harm{letter}ess' for letter in 'bcdfghjk')} nittle {generate_text(0, 70)}"
    ] * 100
    texts = clean + toxic + duplicates
    lexicon = learn_lexicon(
        documents(enumerate(texts)),
        make_labels_df((n, int(n >= 300)) for n in range(len(texts))),
    )
    assert lexicon.judge(f"{generate_text('new', 60)} gr4wlixy n1ttle")[0] > 0.5
    assert lexicon.judge(f"{generate_text('new', 60)} harmbess harmcess")[0] < 0.5


def test_benign_words_sharing_prefix_with_toxic_term_are_not_flagged(spark):
    texts = [generate_text(n, 80) for n in range(100)] + [
        f"{generate_text(-n, 80)} pathetic" for n in range(1, 30)
    ]
    lexicon = learn_lexicon(
        documents(enumerate(texts)),
        make_labels_df((n, int(n >= 100)) for n in range(len(texts))),
    )
    assert lexicon.judge("how pathetic")[0] > 0.5
    assert lexicon.judge("the path to the pathology ward")[1] == []


def test_held_out_documents_are_classified_accurately(spark, large_sample_dir):
    scored_df = toxicity_scores(spark, large_sample_dir)
    held_out_df = scored_df.join(
        spark.read.parquet(f"{large_sample_dir}/labels.parquet"), "doc_id"
    ).filter("held_out")
    confusion_matrix = {
        (toxic, predicted): n
        for toxic, predicted, n in values(
            held_out_df.groupBy("toxic", "predicted").count()
        )
    }
    assert confusion_matrix[1, 1] > 10 * (
        confusion_matrix.get((0, 1), 0) + confusion_matrix.get((1, 0), 0)
    )


def test_edge_case_rows_are_scored_and_retained_with_original_columns(spark):
    docs = add_conflicting_columns(
        documents([*EDGE_CASE_ROWS, (None, "idiot"), (-7, "moron")]),
        "toxicity row toxic_terms",
    )
    assert all(0 < score < 1 for (score,) in values(score_toxicity(docs), "toxicity"))
    assert values(drop_toxic(docs)) == values(
        docs.filter("text is null or text not in ('idiot', 'moron')")
    )
    assert drop_toxic(documents([])).isEmpty()


def test_invalid_or_missing_labels_fall_back_to_seed_lexicon(spark):
    docs = add_conflicting_columns(documents(EDGE_CASE_ROWS), "toxic terms count")
    assert learn_lexicon(docs, make_labels_df([])) is SEED_LEXICON
    assert (
        learn_lexicon(docs, make_labels_df([(-1, 0), (-2, None), (None, 1), (404, 1)]))
        is SEED_LEXICON
    )
    assert (
        learn_lexicon(
            docs, make_labels_df([(-1, 1), (-1, 0), (-2, 0), (-7, 0)])
        ).weights
        == SEED_LEXICON.weights
    )
