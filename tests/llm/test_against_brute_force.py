"""Each corpus query against a plain reading of its rules, over the whole small tables."""

import base64
import hashlib
import re
from collections import Counter, defaultdict

import pytest
import xxhash

from loanbook.llm import queries
from tests.llm.conftest import rows_by_id

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = {c: c + 32 for c in range(65, 91)}
SPACE = " \t\n\v\f\r"


def words(text):
    return WORD.findall(text or "")


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def docs(spark, corpus):
    return [tuple(r) for r in queries.table(spark, corpus, "documents").select("doc_id", "text", "source").collect()]


def same(df, expected, *names):
    got = sorted((tuple(r[n] for n in names) for r in df.collect()), key=repr)
    assert got == sorted(expected, key=repr)


def test_page_archive(spark, corpus):
    pages = [(r.page_id, (r.html or "").encode()) for r in queries.table(spark, corpus, "pages").collect()]
    newest = {}
    for page, html in pages:
        if page is not None:
            newest[html] = max(newest.get(html, page), page)
    expected = []
    for page, html in pages:
        revisit = page is not None and page < newest[html]
        digest = base64.b32encode(hashlib.sha1(html).digest()).decode()
        expected.append((page, len(html), digest, "revisit" if revisit else "response", newest[html] if revisit else None))
    same(queries.page_archive(spark, corpus), expected, "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def test_near_duplicates(spark, corpus, docs):
    def fingerprint(text):
        w = words((text or "").translate(LOWER))
        hashes = [xxhash.xxh64_intdigest(" ".join(w[i : i + 3]), 42) for i in range(max(1, len(w) - 2))] if w else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(d, fingerprint(t)) for d, t, _ in docs]
    root = {f: f for _, f in prints}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in root:
        for b in root:
            if a < b and (a ^ b).bit_count() <= 2:
                root[find(a)] = find(b)
    least = defaultdict(list)
    for d, f in prints:
        if d is not None:
            least[find(f)].append(d)
    expected = [(d, f"{f:016x}", min(least[find(f)], default=None)) for d, f in prints]
    same(queries.near_duplicates(spark, corpus), expected, "doc_id", "fingerprint", "component_id")


def test_url_verdicts(spark, corpus):
    expected = []
    for row in queries.table(spark, corpus, "pages").collect():
        rest = re.match(r"[^/?#]*([^?#]*)", row.url.split("://", 1)[1]) if row.url and "://" in row.url else None
        path = rest[1] if rest else ""
        host = rest[0][: len(rest[0]) - len(path)].translate(LOWER) if rest else ""
        fits = [(len(h + p), h + p, v) for h, p, v in queries.URL_RULES if f".{host}".endswith(f".{h}") and path.startswith(p)]
        expected.append((row.page_id, host, path, *(max(fits)[1:] if fits else (None, "allow"))))
    same(queries.url_verdicts(spark, corpus), expected, "page_id", "host", "path", "rule", "verdict")


def test_repeated_passages(spark, corpus, docs):
    first = {}
    split = [(float("inf") if d is None else d, d, words(t)) for d, t, _ in docs]
    for order, _, w in split:
        for i in range(len(w) - 12):
            key = tuple(w[i : i + 13])
            first[key] = min(first.get(key, order), order)
    expected = []
    for order, d, w in split:
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < order:
                gone.update(range(i, i + 13))
        expected.append((d, len(w), len(gone), sha(" ".join(x for i, x in enumerate(w) if i not in gone))))
    assert any(r[2] for r in expected)
    same(queries.repeated_passages(spark, corpus), expected, "doc_id", "n_words", "n_removed", "kept_sha256")


def test_repeated_lines(spark, corpus, docs):
    key = lambda line: line.strip(SPACE).translate(LOWER)
    count = Counter(k for _, t, _ in docs for k in {key(x) for x in (t or "").split("\n")} if k)
    expected = []
    for d, t, _ in docs:
        lines = (t or "").split("\n")
        kept = [x for x in lines if count[key(x)] < 10]
        expected.append((d, len(lines), len(lines) - len(kept), sha("\n".join(kept))))
    assert any(r[2] for r in expected)
    same(queries.repeated_lines(spark, corpus), expected, "doc_id", "n_lines", "n_dropped", "kept_sha256")


def test_document_quality(spark, corpus, docs):
    expected = []
    for d, t, _ in docs:
        w = words(t)
        windows = [tuple(w[i : i + 3]) for i in range(len(w) - 2)]
        count = Counter(windows)
        repeated = {i + j for i, x in enumerate(windows) if count[x] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        expected.append((d, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", t or "")), len(lines) - len(set(lines)), len(repeated), failed))
    found = queries.document_quality(spark, corpus)
    same(found, expected, "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    assert not found.filter("base_failed and kept").count()


def test_quality_agrees_with_labels(spark, corpus):
    labels = queries.table(spark, corpus, "labels").selectExpr("doc_id", "quality label")
    found = queries.document_quality(spark, corpus).filter("not base_failed").join(labels, "doc_id").filter("label is not null")
    votes = Counter((r.label, r.kept) for r in found.collect())
    assert votes[1, True] >= 0.98 * (votes[1, True] + votes[1, False])
    assert votes[0, False] >= 0.8 * (votes[0, True] + votes[0, False])


def test_benchmark_overlap(spark, corpus, docs):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    normal = lambda t: word.findall((t or "").translate(LOWER))
    owners = defaultdict(set)
    for r in queries.table(spark, corpus, "benchmark").collect():
        w = normal(r.text)
        for i in range(max(1, len(w) - 9) if w else 0):
            owners[tuple(w[i : i + 10])].update([] if r.item_id is None else [str(r.item_id)])
    sizes = {len(k) for k in owners}
    expected = []
    for d, t, _ in docs:
        w, hit, items = normal(t), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (found := owners.get(tuple(w[i : i + n]))) is not None:
                    hit.update(range(i, i + n))
                    items |= found
        expected.append((d, len(w), len(hit), len(items), sha(",".join(sorted(items))), bool(hit)))
    assert any(r[5] for r in expected)
    same(queries.benchmark_overlap(spark, corpus), expected, "doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated")


def test_source_mix(spark, corpus, docs):
    sizes = defaultdict(int)
    for _, t, s in docs:
        sizes[s] += len(words(t))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, free, rest = {}, set(sizes), sum(sizes.values())
    while True:
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        full = {s for s in free if share[s] > 3 * sizes[s]}
        if not full:
            break
        for s in full:
            target[s] = 3 * sizes[s]
            rest -= target[s]
        free -= full
    target |= share
    found = rows_by_id(queries.source_mix(spark, corpus))
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == sorted((str(d), len(words(t))) for d, t, _ in docs)
    taken = defaultdict(int)
    for r in found:
        assert r["source_size"] == sizes[r["source"]] and r["target"] == pytest.approx(target[r["source"]])
        assert 0 <= r["taken"] <= 3 * r["size"]
        taken[r["source"]] += r["taken"]
    for s, t in target.items():
        assert abs(taken[s] - t) <= 1
    assert found == rows_by_id(queries.source_mix(spark, corpus))


def test_predicted_languages(spark, corpus):
    found = queries.predicted_languages(spark, corpus)
    truth = queries.table(spark, corpus, "documents").select("doc_id", "lang", "text")
    both = found.join(truth, "doc_id").filter("held_out and lang is not null and length(text) >= 40").select("lang", "lang_pred").collect()
    assert sum(r.lang == r.lang_pred for r in both) >= 0.97 * len(both) > 0


def test_quality_scores(spark, corpus, docs):
    found = queries.quality_scores(spark, corpus)
    rows = found.collect()
    assert sorted((str(r.doc_id) for r in rows)) == sorted(str(d) for d, _, _ in docs)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in rows)
    labels = {r.doc_id: r.quality for r in queries.table(spark, corpus, "labels").collect() if r.quality is not None}
    both = [(labels[r.doc_id], r.predicted) for r in rows if r.held_out and r.doc_id in labels]
    assert sum(a == b for a, b in both) >= 0.95 * len(both) > 0
    assert sum(b == 0 for a, b in both if a == 0) >= 0.8 * sum(a == 0 for a, _ in both)
