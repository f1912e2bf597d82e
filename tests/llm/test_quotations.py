from pricekpi.llm.quotations import conversations

# Mail invented for the test.
MAIL = [
    (1, "Shall we meet on Monday?\nI have time at nine."),
    (2, "Nine is too early.\n\nAnna wrote:\n> Shall we meet on Monday?\n> I have time at nine."),
    (3, "> Nine is too early.\n>\n> Anna wrote:\n>> Shall we meet on Monday?\n>> I have time at nine.\nTen, then?"),
    (4, "Yes.\n> Ten, then?"),
    (5, "Something else"),
    (6, "Yes.\n> something   ELSE"),
    (7, "Good.\n> Yes.\n>> something else"),
    (8, "Who?\n> words that nobody wrote"),
]


def test_replies_in_order_without_quotes(spark):
    found = {r.message_id: r for r in conversations(spark.createDataFrame(MAIL, "message_id long, text string")).collect()}
    assert {i: r.parent for i, r in found.items()} == {1: None, 2: 1, 3: 2, 4: 3, 5: None, 6: 5, 7: 6, 8: None}
    assert {i: (r.conversation, r.depth) for i, r in found.items()} == {1: (1, 0), 2: (1, 1), 3: (1, 2), 4: (1, 3), 5: (5, 0), 6: (5, 1), 7: (5, 2), 8: (8, 0)}
    assert found[2].text == "Nine is too early." and found[3].text == "Ten, then?"


def parents(spark, texts: list) -> list:
    mail = spark.createDataFrame(list(enumerate(texts)), "message_id long, text string").repartition(3)
    found = {r.message_id: r.parent for r in conversations(mail).collect()}
    return [found[i] for i in range(len(texts))]


def test_quoted_parts(spark):
    # Mail invented for the test.
    letter = "Hello all,\n\nthe boat leaves at six.\nBring a coat.\n\nWho cooks?"
    texts = [letter, "Hello all,\n\nno news.", "> the boat leaves at six.\nToo early.\n> Who cooks?\nI do.", "> Hello all,\n> Who cooks?\nNot me.", "Fine.\n> I do."]
    assert parents(spark, texts) == [None, None, 0, 0, 2]


def test_equal_openers_keep_their_own_replies(spark):
    # Mail invented for the test.
    assert parents(spark, ["Hello", "One.\n> Hello", "Hello", "Two.\n> Hello", "Hello", "Three.\n> Hello"]) == [None, 0, None, 2, None, 4]


def test_odd_rows(spark):
    rows = [(1, None, "a"), (2, "", "b"), (3, "> ", "c"), (None, "x", "d"), (4, "hello", "e"), (4, "hello", "f"), (5, "hi\n> hello", "g"), (6, "hi\n> hello", "h"), (0, "hi\n> hello", "i")]
    mail = spark.createDataFrame(rows, "message_id long, text string, parent string")
    assert {r.message_id: r.parent for r in conversations(mail).collect()} == {0: None, 1: None, 2: None, 3: None, 4: None, 5: 4, 6: 4}
    assert conversations(mail.limit(0)).count() == 0
