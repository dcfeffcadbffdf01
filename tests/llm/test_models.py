"""Labels and languages against their rules written out, on rows made up for the test."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from itertools import product

import numpy as np

from labmu.llm import languages, quality
from labmu.session import ship_package


def test_line_labels_are_the_best_of_all_labellings():
    rng = np.random.default_rng(8)
    for _ in range(40):
        sizes = rng.integers(0, 7, 4)
        first = np.concatenate([[0], np.cumsum(sizes)])
        features = rng.normal(size=(first[-1], 3))
        field = quality.LineField(rng.normal(size=3), rng.normal(size=(2, 2)))
        got = quality.decode(field, features, first)

        def score(labels: tuple[int, ...], start: int) -> float:
            own = sum(features[start + k] @ field.weights for k, label in enumerate(labels) if label)
            return own + sum(field.transitions[a, b] for a, b in zip(labels, labels[1:], strict=False))
        for start, end in zip(first, first[1:], strict=False):
            best = max(product((0, 1), repeat=end - start), key=lambda labels: score(labels, start))
            assert tuple(got[start:end].astype(int)) == best


def pieces(text: str) -> list[int]:
    data = bytes(b + 32 if 65 <= b <= 90 else b for b in text.encode())
    return [((data[k] << 16 | data[k + 1] << 8 | data[k + 2]) * 2654435761 % 2**32) >> 16 for k in range(len(data) - 2)]


def test_languages_follow_bayes_rule(spark):
    ship_package(spark)
    texts = [("en", "the cat and the dog sat there"), ("en", "this is the thing"), ("de", "der hund und die katze"), ("de", "das ist ein ding"),
             ("fr", "le chien et le chat sont là"), (None, "no language"), ("en", None)]
    docs = spark.createDataFrame([(t, name) for name, t in texts], "text string, lang string")
    pages = [(1, "http://a.x.de/1", "<html lang='de'>das ding und der hund</html>"), (2, "http://a.x.de/2", "<html lang=de>die katze</html>"),
             (3, "http://a.x.de/3", "the"), (4, "https://b.x.de", "<p>und das</p>"), (5, "http://y.com/", "<html lang='en'>the dog is there"),
             (6, "http://y.com/p", ""), (7, None, None), (7, "http://y.com/q", "le chat"), (8, "http://z.fr", "sont le ding the")]
    got = languages.identify(spark.createDataFrame(pages, "page_id long, url string, html string"), languages.fit_text(docs)).collect()

    names, counts = ["de", "en", "fr"], defaultdict(Counter)
    for name, text in texts:
        if name and text:
            counts[name].update(pieces(text))
    total = {name: sum(counts[name].values()) + 0.5 * 65536 for name in names}
    read = []
    for page, url, html in pages:
        host = (url or "").partition("://")[2].split("/")[0]
        declared = "de" if "lang='de'" in (html or "") or "lang=de" in (html or "") else "en" if "lang='en'" in (html or "") else ""
        body = (html or "").partition(">")[2].split("<")[0] if "<" in (html or "") else html or ""
        scores = [0.1 * sum(math.log((counts[n][p] + 0.5) / total[n]) for p in pieces(body.strip())) for n in names]
        read.append((page, host, ".".join(host.split(".")[-2:]), host.split(".")[-1], declared, scores, int(np.argmax(scores)) if max(scores) < 0 else None))
    of = {(by, r[by]): Counter(s[6] for s in read if s[by] == r[by]) for r in read for by in (1, 2, 3, 4)}
    every = Counter(r[6] for r in read)
    known = sum(every[k] for k in range(3))
    want = []
    for page, host, domain, suffix, declared, scores, first in read:
        sums = []
        for k in range(3):
            own, one = first == k, first is not None
            seen = {by: of[by, value] for by, value in ((1, host), (2, domain), (3, suffix), (4, declared))}

            def pooled(by: int, wider: float) -> float:
                return (seen[by][k] - own + 5 * wider) / (sum(seen[by][j] for j in range(3)) - one + 5)
            prior = pooled(1, pooled(2, (every[k] + 1) / (known + 3)))
            sums.append(scores[k] + math.log(prior) + sum(math.log((seen[by][k] + 1) / (every[k] + 3)) for by in (3, 4)))
        best = int(np.argmax(sums))
        want.append((page, names[best], round(1 / sum(math.exp(x - sums[best]) for x in sums), 9)))
    assert sorted((r["page_id"], r["lang"], round(r["probability"], 9)) for r in got) == sorted(want)
    assert languages.identify(spark.createDataFrame([], "page_id long, url string, html string"), languages.fit_text(docs)).count() == 0
