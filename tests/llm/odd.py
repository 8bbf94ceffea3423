"""Made-up documents with every oddity that the operators must handle."""

LONG = " ".join(f"word{i}" for i in range(30_000))
TEXTS = [None, "", "   ", "...!", "one", "one two three four", LONG, LONG, "Ünïcode 中文 🙂 a b c\t\n d", "a  b\r\n\r\nc's d_e!! x",
         "<|endoftext|> text", "same text here for all", "same text here for all", "Same text, here: for all.", "\x1c\x1d a\x1cb ½ é!"]


def documents(spark, texts=None, first=10):
    """Rows with extra columns whose names operators might use; one row has no id."""
    rows = [(first + i, t, "en", None, len(t or ""), "mine", i) for i, t in enumerate(texts if texts is not None else TEXTS)]
    if texts is None:
        rows.append((None, "a row without an id", None, "s", None, None, None))
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, kind string, length long")
