from pricekpi.llm.decontamination import find_leaks

# Made-up questions.
QUESTION = "Every morning Anna buys 3 apples and 4 pears at the market, then Anna gives 3 apples to her neighbour for 12 dollars. How much fruit is left?"
OTHER = "the long river turns slowly past old mills and quiet fields before it reaches the northern sea"


def leaks(spark, texts: list, items: list | None = None) -> set:
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items or [(1, QUESTION), (2, OTHER)], "item_id long, text string")
    return {(r.doc_id, r.item_id, r.n_changed > 0) for r in find_leaks(docs, benchmark).collect()}


def test_copies_and_new_parameters_are_found(spark):
    copied = f"some words before {QUESTION} and some after"
    changed = QUESTION.replace("Anna", "Boris").replace("3", "7").replace("12 dollars", "30 euros")
    shouted = OTHER.upper()
    assert leaks(spark, [copied, changed, OTHER, shouted + "."]) == {(0, 1, False), (1, 1, True), (2, 2, False)} | {(3, 2, False)}


def test_values_that_do_not_correspond_are_no_copy(spark):
    one_value_became_two = QUESTION.replace("buys 3", "buys 7").replace("gives 3", "gives 8")
    two_values_became_one = QUESTION.replace("4", "3")
    assert leaks(spark, [one_value_became_two, two_values_became_one]) == set()


def test_each_occurrence_counts_for_itself(spark):
    changed = QUESTION.replace("Anna", "Boris").replace("3", "7").replace("4", "5")
    inconsistent = QUESTION.replace("buys 3", "buys 7").replace("gives 3", "gives 8")
    texts = [f"{QUESTION} {changed}", f"{inconsistent} {'word ' * 500} {QUESTION}", f"{inconsistent} {inconsistent}"]
    assert leaks(spark, texts) == {(0, 1, False), (1, 1, False)}
    sheet = [(1, QUESTION), (2, changed)]
    assert {(d, i) for d, i, _ in leaks(spark, [f"{QUESTION}\n{changed}"], sheet)} == {(0, 1), (0, 2)}


def test_items_without_windows_are_found_as_exact_copies(spark):
    # Made-up items: a short question, a sum, and Chinese ones with and without enough characters for windows.
    items = [(1, "What is the capital of France?"), (2, "12 + 30 + 4 + 5 + 61 + 7 + 8 + 9 + 10 ="), (3, "河水有多深？"), (4, "小明每天早上在市场买苹果和梨，然后回家")]
    texts = ["Tell me: what is the capital of France? Paris.", "12 + 30 + 4 + 5 + 61 + 7 + 8 + 9 + 10 = 146", "请问河水有多深？很深", "我知道小明每天早上在市场买苹果和梨，然后回家。"]
    clean = ["What is the capital of Francesca?", "12 + 30 + 4 + 5 + 61 + 7 + 8 + 9 + 11", "河水深", "What is the capital of Spain?"]
    assert leaks(spark, texts + clean, items) == {(i, i + 1, False) for i in range(4)}


def test_clean_and_odd_texts(spark):
    texts = [None, "", "the long river turns", "12 13 14 15 16 17 18 19 20", "Anna Boris Clara " * 20, "word " * 50_000]
    assert leaks(spark, texts) == set()
    assert leaks(spark, texts, [(None, QUESTION), (3, None), (4, "too short"), (5, "1 2 3 4 5 6 7 8 9")]) == set()


def test_repeated_rows_and_clashing_columns(spark):
    docs = spark.createDataFrame([(1, OTHER, "a"), (1, OTHER, "b"), (None, OTHER, "c")], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(2, OTHER, 1), (2, OTHER, 2)], "item_id long, text string, share int")
    assert [(r.doc_id, r.item_id, r.share) for r in find_leaks(docs, benchmark).collect()] == [(1, 2, 1.0)]
    assert find_leaks(docs.limit(0), benchmark).count() == 0 == find_leaks(docs, benchmark.limit(0)).count()
