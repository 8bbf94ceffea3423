import os

from tests.llm import odd
from tidewater.llm.contamination import find_benchmark_items


def test_every_exact_passage_is_found_and_clean_documents_are_not(spark, data_dir):
    read = lambda name: spark.read.parquet(os.path.join(data_dir, "sf0.1", f"{name}.parquet"))
    docs, items = read("documents").select("doc_id", "text"), {r.item_id: r.text for r in read("benchmark").collect()}
    got = {r.doc_id: set(r.benchmark_items) for r in find_benchmark_items(docs, read("benchmark")).collect()}
    want = {r.doc_id: {i for i, t in items.items() if t in r.text} for r in docs.collect()}
    assert all(want[i] <= got[i] for i in want)
    assert sum(map(bool, got.values())) <= sum(map(bool, want.values())) * 1.05      # the rest holds nearly all of an item


def test_short_edited_and_odd_items(spark):
    long = [f"w{i}" for i in range(60)]
    items = [(1, "one two three"), (2, "a b c d e f g h"), (3, " ".join(long)), (4, None), (5, ""), (6, "?!"), (None, "one"), (2, "x y z q r")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    edited = " ".join(long[:20] + ["new"] + long[21:])
    texts = ["Zero ONE, two three four", "one two", "q a b c d e f g h", "x y z q r", f"before {edited} after", " ".join(long[:30]), " ".join(long) * 2]
    got = find_benchmark_items(odd.documents(spark, texts + odd.TEXTS), benchmark).orderBy("doc_id").collect()
    assert [r.benchmark_items for r in got[:7]] == [[1], [], [2], [2], [3], [], [3]]
    assert [r.benchmark_items for r in got[7:]] == [[1] if t == "one two three four" else [] for t in odd.TEXTS]
    assert find_benchmark_items(odd.documents(spark, []), benchmark).count() == 0
    assert find_benchmark_items(odd.documents(spark), benchmark.limit(0)).filter("size(benchmark_items) > 0").count() == 0


def test_passages_with_one_changed_word_are_found_wherever_it_stands(spark):
    items = {n: [f"w{n}x{i}" for i in range(n)] for n in range(15, 61)}
    benchmark = spark.createDataFrame([(n, " ".join(own)) for n, own in items.items()], "item_id long, text string")
    texts, want = [], []
    for n, own in items.items():
        for at in range(n):
            texts.append(" ".join([f"before{i}" for i in range((n + at) % 8)] + own[:at] + ["new"] + own[at + 1:] + ["after"] * 9))
            lost = min(at, n - 5) - max(at - 4, 0) + 1                                    # shingles with the changed word
            want.append([n] if 5 * (n - 4 - lost) >= 4 * (n - 4) else [])
    got = find_benchmark_items(odd.documents(spark, texts), benchmark).orderBy("doc_id").collect()
    assert [r.benchmark_items for r in got] == want


def test_weights_do_not_depend_on_the_size_of_blocks(spark):
    # Made-up items that share most of their words, so that only the whole benchmark tells what is common.
    common = [f"c{i}" for i in range(18)]
    items = [(n, " ".join(common + [f"own{n}x{i}" for i in range(12)])) for n in range(40)]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    texts = [" ".join(t.split()[7:]) for _, t in items] + [" ".join(t.split()[:20]) for _, t in items]
    whole, split = ([r.benchmark_items for r in find_benchmark_items(odd.documents(spark, texts), benchmark, items_at_once=n).orderBy("doc_id").collect()]
                    for n in (1000, 7))
    assert whole == split == [[n] for n in range(40)] + [[]] * 40
