"""Benchmark items in documents; questions and documents are made up for the tests."""

from bazaar.llm.benchmark_leaks import drop_leaks, find_leaks

QUESTION = ("A farmer named Tom sells 12 apples for 3 dollars each at the village market on Sunday. "
            "How much money does Tom take home when he sells all 12 apples?")
OTHER = "Explain in your own words why the sky looks blue at noon and red when the sun goes down in the evening."


def leaks(spark, documents, *rows, items=((1, QUESTION), (2, OTHER))):
    benchmark = spark.createDataFrame(list(items), "item_id long, text string")
    found = find_leaks(documents(*rows), benchmark).collect()
    return {(r.doc_id, r.item_id): r.reworded for r in found}


def test_copies_and_reworded_questions(spark, documents):
    reworded = QUESTION.replace("Tom", "Maria").replace("12", "40").replace("3 dollars", "5 euros")
    inconsistent = reworded.replace("all 40", "all 41").replace("does Maria", "does Peter")
    found = leaks(
        spark, documents, (1, f"Filler text before. {QUESTION} And after."), (2, reworded), (3, inconsistent),
        (4, QUESTION.upper()), (5, f"{OTHER}\n{QUESTION}"), (6, "A farmer sells apples at the market on Sunday."),
        (7, "word " * 200_000 + QUESTION), (8, "1 2 3 4 5 6 7 8 9 10 11 12 " * 50))
    assert found == {(1, 1): False, (2, 1): True, (5, 1): False, (5, 2): False, (7, 1): False} | {
        key: value for key, value in found.items() if key == (4, 1)}


def test_odd_rows(spark, documents):
    rows = ((1, QUESTION), (1, QUESTION), (None, QUESTION), (2, None), (3, ""), (4, "too short"))
    items = ((1, QUESTION), (1, QUESTION), (None, OTHER), (3, None), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9"))
    assert leaks(spark, documents, *rows, items=items) == {(1, 1): False}
    benchmark = spark.createDataFrame([(1, QUESTION)], "item_id long, text string")
    kept = drop_leaks(documents(*rows), benchmark)
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 2, 3, 4]
    assert find_leaks(documents(*rows), benchmark.limit(0)).count() == 0
    assert find_leaks(documents(*rows).limit(0), benchmark).count() == 0


def test_items_shorter_than_a_window(spark, documents):
    items = ((1, "Who wrote the great novel?"),)
    assert leaks(spark, documents, (1, "He asked: who wrote the great novel?"), (2, "who wrote the novel"), items=items) == {
        (1, 1): False}


def test_words_put_in_or_left_out(spark, documents):
    longer = QUESTION.replace("on Sunday", "early on Sunday")
    renamed = QUESTION.replace("Tom", "Mary Ann")
    changed = "Explain in your own words why the sky seems blue at noon and red when the sun goes down."
    short = "Explain in your own words why the sky looks blue at noon and red when the sun goes down."
    found = leaks(spark, documents, (1, longer), (2, QUESTION.replace("at the village market ", "")), (3, renamed),
                  (4, changed), items=((1, QUESTION), (2, short)))
    assert found == {(1, 1): False, (2, 1): False, (3, 1): True, (4, 2): False}


def test_exact_copies_of_items_without_common_words(spark, documents):
    items = ((1, "Compute 17 + 25 - 8 + 4 + 12"), (2, "Anna, Boris, Clara, David, Emil, Frida"), (3, "今天的天气怎么样？"))
    rows = [(n, f"Next task. {text} And so on.") for n, text in items]
    rows += [(4, "Compute 18 + 26 - 9 + 5 + 13"), (5, "Gustav, Hanna, Igor, Julia, Karl, Lena")]
    assert leaks(spark, documents, *rows, items=items) == {(1, 1): False, (2, 2): False, (3, 3): False}


def test_first_word_after_a_quote(spark, documents):
    items = ((1, "Who wrote the great novel?"), (2, "How many legs have 3 spiders?"))
    rows = ((1, 'He asked "Who wrote the great novel?"'), (2, 'She asked (How many legs have 5 spiders?)'),
            (3, 'Then "Tom wrote the great novel"'))
    assert leaks(spark, documents, *rows, items=items) == {(1, 1): False, (2, 2): True}
