"""Small made-up tables with odd rows for the corpus operators."""

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long, size string, score string"


def documents(spark, rows):
    """Documents of (doc_id, text, source), with extra columns whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", s, None, "own size", "own score") for i, t, s in rows], DOCUMENTS)


def odd_documents(spark):
    """Made-up texts: null, empty, blank, repeated, very long, without spaces, and special characters."""
    long_text = " ".join(f"word{i % 977}" for i in range(30_000))
    return documents(
        spark,
        [(1, None, "a"), (2, "", "a"), (3, " \n\t ", None), (4, "one", "b"), (4, "one", "b"), (5, "two words", None)]
        + [(6, long_text, "a"), (7, "x" * 20_000, "b"), (8, "<|endoftext|> é 𝔘 ½\x1c\x85", "c"), (None, "no id here at all", "a")],
    )
