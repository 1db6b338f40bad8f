"""Plain Python versions of the corpus operators, for comparison on small tables."""

import hashlib
import math
import re
from collections import Counter, defaultdict


def fold(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def benchmark_hits(documents, items, window=10):
    """{doc_id: (n_words, n_hit, item ids)} by comparing word lists."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t))
    windows = defaultdict(set)
    for item, text in items:
        own = words(text)
        size = min(window, len(own))
        for i in range(len(own) - size + 1 if size else 0):
            windows[tuple(own[i : i + size])].add(str(item))
    sizes = {len(w) for w in windows}
    result = {}
    for doc, text in documents:
        own, hit, found = words(text), set(), set()
        for i in range(len(own)):
            for size in sizes:
                if (w := tuple(own[i : i + size])) in windows and len(w) == size:
                    hit.update(range(i, i + size))
                    found |= windows[w]
        result[doc] = (len(own), len(hit), sorted(found))
    return result


def exact_duplicates(documents):
    """{doc_id: (keep_id, group_size, digest)} for distinct doc_ids."""
    groups = defaultdict(list)
    for doc, text in documents:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc))
    result = {}
    for text, own in groups.items():
        for _, doc in own:
            result[doc] = (min(own)[1], len(own), hashlib.sha256(text.encode()).hexdigest())
    return result


def targets(sizes, weights=(5, 2, 1), share=1.5, most=2.0):
    """{source: target}, resharing what capped sources leave until none is above its cap."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped, goal = set(), share * sum(sizes.values())
    while True:
        free = [s for s in order if s not in capped]
        left = goal - sum(most * sizes[s] for s in capped)
        level = left / sum(weight[s] for s in free) if free else 0
        above = {s for s in free if level * weight[s] > most * sizes[s]}
        if not above:
            return {s: most * sizes[s] if s in capped else level * weight[s] for s in order}
        capped |= above


def near_duplicates(documents, width=3, share=85):
    """{doc_id: (n_shingles, component)} by comparing all pairs."""
    sets = {}
    for doc, text in documents:
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text))
        sets[doc] = {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()
    parent = {d: d for d in sets}

    def root(d):
        while parent[d] != d:
            d = parent[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            small, large = sorted((len(sets[a]), len(sets[b])))
            if small and 100 * small >= share * large:
                both = len(sets[a] & sets[b])
                if 100 * both >= share * (small + large - both):
                    x, y = sorted((root(a), root(b)))
                    parent[y] = x
    return {d: (len(sets[d]), root(d)) for d in ids}


def repeated_bytes(documents, length=100):
    """{doc_id: (n_bytes, n_removed, n_spans, digest)} by looking at every string."""
    seen, result = set(), {}
    for doc, text in sorted(documents):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            key = data[i : i + length]
            if key in seen:
                gone[i : i + length] = b"\1" * length
            seen.add(key)
        spans = len(re.findall(b"\1+", bytes(gone)))
        kept = bytes(b for b, g in zip(data, gone) if not g)
        result[doc] = (len(data), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return result


def counts(rows):
    return Counter(tuple(r) for r in rows)


def ranked(documents, items, top=20):
    """[(item, rank, doc, score)] by scoring every document for every item; ids must not be null."""
    terms = lambda t: Counter(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(t)))
    docs = [(doc, terms(text)) for doc, text in documents]
    count = sum(1 for _, own in docs if own)
    total = sum(sum(own.values()) for _, own in docs)
    result = []
    for item, text in items:
        scores = []
        for doc, own in docs:
            score = 0
            for term, times in terms(text).items():
                if term in own:
                    holders = sum(1 for _, other in docs if term in other)
                    weight = math.floor(1000 * math.log((2 * count + 2) / (2 * holders + 1)))
                    length = 75 + 25 * sum(own.values()) * count // total
                    score += times * weight * (10**9 * own[term] // (1000 * own[term] + 12 * length))
            if score:
                scores.append((-score, doc))
        result += [(item, i + 1, doc, -score) for i, (score, doc) in enumerate(sorted(scores)[:top])]
    return result


def periodic_runs(words, shortest=6, repeats=4):
    """[(start, length, period)] by comparing words at every distance."""
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            smaller = any(words[start : start + length - p] == words[start + p : start + length] for p in range(1, period))
            if end > start and length >= max(shortest, repeats * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start + 1)
    return sorted(found, key=lambda run: (run[0], run[2]))


def personal_spans(text):
    """Spans of addresses, cards and phones as (start, kind, end), by plain patterns and checks."""
    digits = lambda match: [int(c) for c in match if c in "0123456789"]

    def luhn(match):
        own = digits(match)[::-1]
        return 12 <= len(own) <= 19 and (sum(own[::2]) + sum(sum(divmod(2 * d, 10)) for d in own[1::2])) % 10 == 0

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", luhn),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    found = [
        (m.start(), place, kind, m.end())
        for place, (kind, pattern, check) in enumerate(kinds) for m in re.finditer(pattern, text) if check(m[0])
    ]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))
