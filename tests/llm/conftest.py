import pytest

#: Made-up texts: ordinary ones, copies, and odd cases.
TEXTS = [
    "The river rose by two metres on Monday, and the old mill stood in water up to its windows for a day.",
    "The river rose by two metres on Monday, and the old mill stood in water up to its windows for a day.",
    "The river rose by two metres on Monday, and the old mill stood in water up to its windows for a week.",
    None, "", " \n\t ", "one", "one two three", "a b c d e", "A B C D E", "é è ü", "word " * 3000,
    "x" * 50_000, "same line here\nsame line here\nother line\n\nsame line here", "\n\n", "😀 emoji 😀 text",
]


@pytest.fixture()
def rows(spark):
    """Odd texts, with extra columns whose names an operator uses for its results."""
    made = [(i, t, "s", 1, "x") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(made, "doc_id long, text string, source string, n_words int, score string")


@pytest.fixture()
def no_rows(rows):
    return rows.where("false")
