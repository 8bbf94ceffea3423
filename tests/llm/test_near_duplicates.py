import random
import re

from tests.llm import odd
from tidewater.llm.components import components
from tidewater.llm.near_duplicates import near_duplicate_classes, without_near_duplicates


def shingles(text):
    words = re.findall(r"[a-z0-9]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(texts):
    """Classes and link counts from all pairs."""
    sets = {i: shingles(t) for i, t in texts.items()}
    near = {i: [j for j in sets if j != i and s and len(s & sets[j]) >= 0.8 * len(s | sets[j])] for i, s in sets.items()}
    root = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for i in sets:
            least = min([root[i], *(root[j] for j in near[i])])
            changed |= least != root[i]
            root[i] = least
    return {i: (root[i], len(near[i])) for i in sets}


def made_up_texts():
    """Unrelated texts, exact copies, chains of edits, and a group of 300 near copies."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(5))
    texts = [" ".join(word() for _ in range(rng.randint(20, 200))) for _ in range(150)]
    for i in range(40):
        texts.append(texts[i].upper())
        words = texts[i].split()
        for _ in range(3):
            words[rng.randrange(len(words))] = word()
            texts.append(" ".join(words))
    base = [word() for _ in range(300)]
    for _ in range(300):
        words = list(base)
        for _ in range(rng.randint(1, 4)):
            words[rng.randrange(300)] = word()
        texts.append(", ".join(words))
    rng.shuffle(texts)
    return texts


def test_classes_and_links_match_a_comparison_of_all_pairs(spark):
    texts = made_up_texts()
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(odd.documents(spark, texts)).collect()}
    want = brute_force({10 + i: t for i, t in enumerate(texts)})
    wrong = [i for i in want if got[i] != want[i]]
    assert len(got) == len(want) and len(wrong) <= 4, wrong      # a pair at the very bound may be missed


def test_odd_documents_have_defined_classes(spark):
    got = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicate_classes(odd.documents(spark)).collect()}
    assert len(got) == len(odd.TEXTS) + 1 and got[None] == (None, 0)
    ids = {i: t for i, t in enumerate(odd.TEXTS, 10)}
    assert all(got[i] == (i, 0) for i, t in ids.items() if not re.search(r"\w", t or ""))
    assert [got[i] for i, t in ids.items() if t == odd.LONG] == [(16, 1)] * 2
    assert [got[i] for i, t in ids.items() if t and t.lower().startswith("same")] == [(21, 2)] * 3
    assert near_duplicate_classes(odd.documents(spark, [])).count() == 0


def test_one_document_of_each_class_stays_with_its_columns(spark):
    docs = odd.documents(spark)
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert ids == {None, *range(10, 10 + len(odd.TEXTS))} - {17, 22, 23}


def test_repeated_rows_and_repeated_ids(spark):
    words = [f"w{i}" for i in range(60)]
    text, near, other = " ".join(words), " ".join(words[:-1]), " ".join(reversed(words))
    rows = [(1, text), (1, text), (1, other), (2, near), (3, near), (3, near), (4, "alone here"), (4, "alone here"), (5, None), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = sorted(map(tuple, near_duplicate_classes(docs).collect()))
    assert got == [(1, 1, 0), (1, 1, 4), (1, 1, 4), (2, 1, 4), (3, 1, 4), (3, 1, 4), (4, 4, 1), (4, 4, 1), (5, 5, 0), (5, 5, 0)]
    kept = sorted(map(tuple, without_near_duplicates(docs).collect()), key=str)
    assert kept == sorted([(1, text), (1, other), (4, "alone here"), (5, None)], key=str)


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = spark.createDataFrame([*chain, (5, 1), (5, 2), (9, 5), (7, 7)], "x long, y long")
    got = {r.id: r.root for r in components(links).collect()}
    assert got == {**{i: 100 for i in range(100, 161)}, 1: 1, 2: 1, 5: 1, 9: 1}
