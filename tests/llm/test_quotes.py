from demandlake.llm.quotes import conversations

# Made-up mail for the tests.
MAIL = [
    (10, 1, "Shall we meet on Friday?"),
    (11, 2, "> Shall we meet  on friday?\nYes, at noon."),
    (12, 3, "> > Shall we meet on Friday?\n> Yes, at noon.\nSee you there."),
    (13, 4, ">Yes, at noon.\nToo early for me.\nSorry."),
    (20, 2, "An unrelated question"),
    (21, 9, "> Words that nobody sent\nHello"),
    (30, 5, None),
    (31, 6, "   "),
    (32, 7, ">\n> \nOnly marks"),
    (11, 8, "a repeated id"),
    (None, 1, "no id"),
]


def test_replies_are_linked_and_ordered(spark):
    rows = conversations(spark.createDataFrame(MAIL, "message_id long, sent long, text string")).collect()
    got = {r.message_id: (r.parent_id, r.conversation_id, r.depth, r.position, r.quote_levels, r.text) for r in rows}
    assert got == {
        10: (None, 10, 0, 0, 0, "Shall we meet on Friday?"),
        11: (10, 10, 1, 1, 1, "Yes, at noon."),
        12: (11, 10, 2, 2, 2, "See you there."),
        13: (11, 10, 2, 3, 1, "Too early for me.\nSorry."),
        20: (None, 20, 0, 0, 0, "An unrelated question"),
        21: (None, 21, 0, 0, 1, "Hello"),
        30: (None, 30, 0, 0, 0, ""),
        31: (None, 31, 0, 0, 0, ""),
        32: (None, 32, 0, 0, 1, "Only marks"),
    }


def test_common_words_are_told_apart_by_what_they_answer(spark):
    """Two authors said "Yes"; the second level of the quotation tells which one is answered."""
    mail = [
        (1, 1, "First question"),
        (2, 2, "Second question"),
        (3, 3, "> First question\nYes"),
        (4, 4, "> Second question\nYes"),
        (5, 5, "> > Second question\n> Yes\nFine"),
        (6, 6, "> Yes\nWhich?"),
    ]
    got = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()}
    assert got == {1: None, 2: None, 3: 1, 4: 2, 5: 4, 6: 3}


def test_partial_quotations_find_their_message(spark):
    """One paragraph, a text without its signature, a rewrapped sentence, two messages in turn, and a greeting alone."""
    mail = [
        (1, 1, "The meeting room is taken on Friday.\n\nCould we use the large hall instead? It has a screen.\n\nKind regards from\nRobin of the office"),
        (2, 2, "The caterer needs the number of guests by Tuesday evening.\nKind regards from\nRobin of the office"),
        (3, 3, "> Could we use the large hall instead?\nYes."),
        (4, 4, "> The caterer needs the number of guests by Tuesday evening.\nForty."),
        (5, 5, "> The caterer needs the number\n> of guests by Tuesday evening.\nWhy?"),
        (6, 6, "> The meeting room is taken on Friday.\nBy whom?\n> The caterer needs the number of guests by Tuesday evening.\nForty."),
        *[(i, i, f"Note {i}\nHave a good weekend") for i in range(10, 40)],
        (50, 50, "> A note that nobody here has sent\n> Have a good weekend\nYou too"),
    ]
    got = {r.message_id: r.parent_id for r in conversations(spark.createDataFrame(mail, "message_id long, sent long, text string")).collect()}
    assert {k: v for k, v in got.items() if v} == {3: 1, 4: 2, 5: 2, 6: 2}


def test_long_threads_and_no_rows(spark):
    mail = [(i, i, (f"> word {i - 1}\n" if i else "") + f"word {i}") for i in range(70)]
    frame = spark.createDataFrame(mail, "message_id long, sent long, text string")
    rows = conversations(frame).collect()
    assert {(r.message_id, r.conversation_id, r.depth, r.position) for r in rows} == {(i, 0, i, i) for i in range(70)}
    assert conversations(frame.limit(0)).count() == 0
