"""Small document tables made up for the tests, odd rows included."""

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copy int, digest string"
PROSE = "The river rose after the rain and the old mill turned again while children watched from the narrow bridge"

# The last two columns clash with names that operators use inside.
ROWS = [
    (1, PROSE, "en", "a", 1, 0, "x"),
    (2, PROSE.upper(), "en", "a", 1, 0, "x"),
    (3, None, None, None, None, None, None),
    (4, "", "en", "b", 0, 0, "x"),
    (5, " \n\t ", "en", "b", 4, 0, "x"),
    (6, "Été chaud à Paris ÉTÉ", "fr", None, 5, 0, "x"),
    (7, "étÉ chaud à Paris ÉTÉ", "fr", "b", 5, 0, "x"),
    (8, "word " * 5000, "en", "c", 5, 0, "x"),
    (9, PROSE + " today", "en", "c", 5, 0, "x"),
    (9, PROSE + " today", "en", "c", 5, 0, "x"),
    (None, "no id here", "en", "c", 5, 0, "x"),
]


def odd_documents(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
