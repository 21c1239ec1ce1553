"""Benchmark questions found in documents, whole, in part and with other values. All texts are made up."""

import numpy as np

from tests.llm.rows import ODD_TEXTS, clashing, documents
from volspark.llm.decontamination import find_questions
from volspark.llm.windows import inside, window_hashes

QUESTION = ("A farmer named Alice sells 12 baskets of plums for 30 dollars each. On the way home "
            "Alice gives 5 baskets to a neighbour. How many of the 12 baskets were paid for?")
OTHER = "Which of the old rivers in the north flows past three castles before it reaches the sea?"
CLEAN = ("A teacher named Robert reads 12 books about the sea every summer and then tells his class "
         "what the old rivers in the north look like from above.")


def test_questions_and_variants(spark):
    changed = QUESTION.replace("Alice", "Boris").replace("12", "40").replace("dollars", "euros")
    mixed_up = QUESTION.replace("12 baskets of", "40 baskets of").replace("named Alice", "named Boris")
    texts = [f"Some words before. {QUESTION} And some after.", changed.upper().capitalize(), changed, mixed_up,
             CLEAN, f"{CLEAN}\n{OTHER.lower()}\n{QUESTION}", " ".join(OTHER.split()[:14]), OTHER[:40], *ODD_TEXTS]
    docs = clashing(documents(spark, texts), "leaked_items", "item", "w")
    benchmark = spark.createDataFrame(
        [(1, QUESTION), (1, QUESTION), (2, OTHER), (3, "too short"), (4, None), (5, "")], "item_id int, text string")
    found = {r.doc_id: r.leaked_items for r in find_questions(docs, benchmark).collect()}
    assert [found[i] for i in (0, 2, 3, 4, 5, 6, 7)] == [[1], [1], [1], [], [1, 2], [2], []]
    assert len(found) == len(texts) and not any(found[i] for i in range(8, len(texts)))


def test_questions_that_repeat(spark):
    """Asked twice with different values, and a question that repeats its own phrase with other values."""
    phrase = "the baker sells {} loaves of fresh bread to the old man on market day"
    repeating = f"Early {phrase.format(5)}, and later {phrase.format(7)}."
    asked_twice = f"{QUESTION} Next task. {QUESTION.replace('Alice', 'Boris').replace('12', '40')}"
    benchmark = spark.createDataFrame([(1, QUESTION), (2, repeating)], "item_id int, text string")
    found = find_questions(documents(spark, [asked_twice, repeating]), benchmark)
    assert sorted((r.doc_id, r.leaked_items) for r in found.collect()) == [(0, [1]), (1, [2])]


def test_capitals_that_tell_nothing(spark):
    """Upper, lower and title case; with other numbers, also where one number is changed but once."""
    texts = [QUESTION.upper(), QUESTION.lower(), QUESTION.title(), QUESTION.upper().replace("12", "40"),
             QUESTION.upper().replace("12 BASKETS OF", "40 BASKETS OF"), CLEAN.upper()]
    benchmark = spark.createDataFrame([(1, QUESTION), (2, OTHER)], "item_id int, text string")
    found = {r.doc_id: r.leaked_items for r in find_questions(documents(spark, texts), benchmark).collect()}
    assert found == {0: [1], 1: [1], 2: [1], 3: [1], 4: [1], 5: []}


def test_changed_values_count_only_where_consistent(spark):
    """One value for two is no variant, but 13 words in a row that are the question's own are a copy."""
    question = "In the shop a boy buys 3 pens and 3 cups for his sister and then walks home with them."
    long = f"{question[:-1]} before the rain begins."
    benchmark = spark.createDataFrame([(1, question), (2, long)], "item_id int, text string")
    texts = [question.replace("3 cups", "4 cups"), question.replace("3", "4"), long.replace("3 cups", "4 cups")]
    found = {r.doc_id: r.leaked_items for r in find_questions(documents(spark, texts), benchmark).collect()}
    assert found == {0: [], 1: [1, 2], 2: [2]}


def test_values_that_become_equal(spark):
    question = "In the shop a boy buys 3 pens and 5 cups for his sister and then walks home with them."
    benchmark = spark.createDataFrame([(1, question)], "item_id int, text string")
    found = find_questions(documents(spark, [question.replace("3", "4").replace("5", "4")]), benchmark)
    assert [r.leaked_items for r in found.collect()] == [[1]]


def test_names_that_open_sentences(spark):
    question = "Tom has 12 apples. Ann has 4 apples. Bob has 7 more than Ann. How many apples do they have?"
    changed = question.replace("Tom", "Eva").replace("Ann", "Jim").replace("Bob", "Lea")
    benchmark = spark.createDataFrame([(1, question)], "item_id int, text string")
    found = find_questions(documents(spark, [changed, question]), benchmark)
    assert sorted((r.doc_id, r.leaked_items) for r in found.collect()) == [(0, [1]), (1, [1])]


def test_short_questions_and_many_numbers(spark):
    questions = ["Sort 5, 3, 9, 1, 7, 2 in ascending order", "What is the capital of France?", "Why not?"]
    benchmark = spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    texts = [f"Task: {questions[0]}. Then rest.", f"He asked: {questions[1]} Nobody knew.", "So it is. Why not? Well.",
             "Sort 5, 3, 9, 1, 7, 4 in ascending order", "I wonder why not? all of them came", "the capital of France"]
    found = {r.doc_id: r.leaked_items for r in find_questions(documents(spark, texts), benchmark).collect()}
    assert found == {0: [0], 1: [1], 2: [2], 3: [], 4: [], 5: []}


def test_empty_tables(spark):
    benchmark = spark.createDataFrame([], "item_id int, text string")
    assert [r.leaked_items for r in find_questions(documents(spark, [QUESTION]), benchmark).collect()] == [[]]
    assert find_questions(documents(spark, []), benchmark).count() == 0


def test_window_hashes_tell_windows_apart():
    words = np.random.default_rng(1).integers(0, 3, 4000).astype(np.uint64)
    for size in (1, 2, 3, 5, 8, 13, 50):
        hashes = window_hashes(words, size)
        windows = [tuple(words[i:i + size].tolist()) for i in range(len(words) - size + 1)]
        assert len(hashes) == len(windows) and len(set(hashes.tolist())) == len(set(windows))
        assert len(set(zip(windows, hashes.tolist()))) == len(set(windows))
    assert inside(np.array([0, 2, 2, 7]), 3).tolist() == [2, 3, 4]
    assert len(window_hashes(words[:3], 8)) == 0
