import random

import pytest

from stockroom.llm import contamination

QUESTION = ("A train leaves the station with Anna at 60 km per hour, and after 3 hours Anna has gone far. "
            "How many kilometres did the train travel before it stopped again?")


@pytest.fixture
def found(spark, documents):
    def run(rows, questions=((1, QUESTION),)):
        benchmark = spark.createDataFrame(list(questions), "item_id long, text string")
        return {(r["doc_id"], r["item_id"]): r["reworded"] for r in contamination.leaks(documents(rows), benchmark).collect()}
    return run


def test_exact_and_reparameterised_questions(found, prose):
    other = QUESTION.replace("60", "1,250.5").replace(" km ", " miles ").replace("Anna", "Omar").replace("3 hours", "7 hours")
    rows = [(1, f"{prose(1)}. {QUESTION} {prose(2)}"), (2, f"{prose(3)}. {other}"), (3, prose(4)),
            (4, QUESTION.lower().replace("a train", "A train")), (5, QUESTION[:40])]
    assert found(rows) == {(1, 1): False, (2, 1): True, (4, 1): False}


def test_inconsistent_values_do_not_match(found):
    mixed = "We saw that Anna met Anna and then Anna thanked Anna for it"
    assert found([(1, mixed.replace("Anna", "Omar"))], [(1, mixed)]) == {(1, 1): True}
    assert found([(1, "We saw that Omar met Lena and then Paul thanked Rosa for it")], [(1, mixed)]) == {}


def test_odd_rows(found, prose):
    long_text = prose(1, 40_000) + ". " + QUESTION
    rows = [(1, None), (2, ""), (3, QUESTION), (3, QUESTION), (4, long_text), (5, "\x01\x02 @ # ~")]
    assert set(found(rows, [(1, QUESTION), (1, QUESTION), (2, None), (3, "too short"), (None, "")])) == {(3, 1), (4, 1)}
    assert found([]) == {} and found(rows, []) == {}


def test_many_questions_without_broadcast(found, monkeypatch):
    monkeypatch.setattr(contamination, "BROADCAST_WINDOWS", 0)
    assert found([(1, QUESTION)]) == {(1, 1): False}


def test_names_that_begin_sentences(found):
    item = "Tom has 5 apples and buys 3 more. Tom gives 2 apples to Ann. How many apples does Tom have left?"
    again = "Sam has 7 apples and buys 4 more. Sam gives 6 apples to Sue. How many apples does Sam have left?"
    assert found([(1, again), (2, item), (3, item.lower())], [(1, item)]) == {(1, 1): True, (2, 1): False, (3, 1): False}


def test_equal_numbers_change_independently(found):
    item = "The shop on the corner sells 2 pens at 2 dollars to every child who asks for them"
    again = item.replace("2 pens", "3 pens").replace("2 dollars", "5 dollars")
    assert found([(1, again), (2, item.replace("2 pens", "7 pens"))], [(1, item)]) == {(1, 1): True, (2, 1): True}


def test_one_other_name_drops_only_its_windows(found):
    item = ("We saw that Anna met the old baker on the way to town and later in the day we heard that "
            "the mayor had asked Anna for a loaf of bread and some salt")
    assert found([(1, item.replace("asked Anna", "asked Rosa"))], [(1, item)]) == {(1, 1): False}


def test_placeholders_alone_are_no_evidence(found):
    item = "2 4 8 16 32 64 128 256 512 1024 2048 4096"
    assert found([(1, " ".join(map(str, range(50)))), (2, item)], [(1, item)]) == {(2, 1): False}


def test_short_questions_are_found_word_for_word(found, prose):
    items = [(1, "What is the capital of France?"), (2, "Who wrote Hamlet?"), (3, "?"), (4, None), (5, QUESTION)]
    rows = [(1, f"{prose(1, 40_000)}. What is the capital of France? Paris."), (2, "what is the capital of france"),
            (3, "What is the capital of Spain?"), (4, f"Who wrote Hamlet? {QUESTION}"), (5, "?"), (6, None)]
    assert found(rows, items) == {(1, 1): False, (2, 1): False, (4, 2): False, (4, 5): False}


def test_short_answers_count_only_on_their_own(found):
    rows = [(1, "She said yes to all of it, and 3.5 of them came"), (2, "Is it? Yes! It is."), (3, "first line\nyes\nlast line"), (4, "(Yes.)")]
    assert set(found(rows, [(1, "Yes"), (2, "5")])) == {(2, 1), (3, 1), (4, 1)}


def test_tables_of_numbers_stay_cheap(found):
    rng = random.Random(1)
    rows = [(i, " ".join(str(rng.randrange(10**6)) for _ in range(20_000))) for i in range(4)]
    items = [(i, " ".join(text.split()[500 * i:500 * i + 200])) for i, text in rows]
    assert found(rows, items) == {(i, i): False for i in range(4)}


def test_shares_equal_comparing_every_window(spark, documents, prose):
    rng = random.Random(2)
    items = {i: prose(i, 30).split() for i in range(8)}
    rows = []
    for doc in range(40):
        parts = [prose(100 + doc, 30).split()]
        for i in rng.sample(sorted(items), 3):
            start = rng.randrange(20)
            parts += [items[i][start:start + rng.randrange(5, 31)], prose(200 + doc, 9).split()]
        rows.append((doc, " ".join(word for part in parts for word in part)))

    def windows(words):
        return [tuple(words[i:i + 8]) for i in range(len(words) - 7)]

    shares = {(doc, i): sum(w in set(windows(text.split())) for w in windows(item)) / len(windows(item))
              for doc, text in rows for i, item in items.items()}
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    found = {(r.doc_id, r.item_id): r.share for r in contamination.leaks(documents(rows), benchmark).collect()}
    assert found == pytest.approx({pair: share for pair, share in shares.items() if share >= contamination.LEAST_SHARE})
