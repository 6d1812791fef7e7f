"""Plain Python versions of the corpus operators, for tests on a few rows."""

import random
import re
from collections import Counter, defaultdict

WORD = r"[^\x20\x09-\x0D]+"


def lower(text):
    """A-Z only, as the operators do."""
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts(n=60, seed=5):
    """Invented texts: random words, exact and near copies, shared lines, symbols, odd white space, empty and null."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7))) for _ in range(80)]
    shared = ["  This notice is printed below every single page of the site. ", "short line"]
    texts = [None, "", " ", "\n\n", "one", "one two", "A" * 3000, "x " * 500, "###\t$$$ <b> | | |"]
    while len(texts) < n:
        lines = [" ".join(rng.choices(words, k=rng.randint(1, 30))) for _ in range(rng.randint(1, 6))]
        lines += rng.sample(shared, rng.randint(0, 2)) + rng.choices(lines, k=rng.randint(0, 2))
        rng.shuffle(lines)
        texts.append("\n".join(lines))
        if rng.random() < 0.4:
            texts.append(rng.choice([texts[-1], texts[-1].replace("a", "A"), texts[-1] + " end", "Start " + texts[-1]]))
    return texts[:n]


def quality_counts(text):
    words, lines = re.findall(WORD, text or ""), (text or "").split("\n")
    windows = Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
    inside = {i + k for i in range(len(words) - 4) if windows[tuple(words[i : i + 5])] > 1 for k in range(5)}
    worded = [line for line in lines if re.search(WORD, line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(worded) - len(set(worded)), len(inside)


def without_shared_lines(texts, min_docs, min_chars):
    """texts: id to text. Gives id to (lines, dropped, text)."""

    def key(line):
        return lower(line.strip(" \t\n\v\f\r"))

    holders = defaultdict(set)
    for doc, text in texts.items():
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc)
    out = {}
    for doc, text in texts.items():
        lines = (text or "").split("\n")
        stay = [x for x in lines if len(key(x)) < min_chars or len(holders[key(x)]) < min_docs or doc == max(holders[key(x)])]
        out[doc] = len(lines), len(lines) - len(stay), "\n".join(stay)
    return out


def benchmark_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text or ""))


def passages(text, items, width=10):
    """Words, words inside item windows, and the ids of items with a window in the text."""
    words = benchmark_words(text)
    hit, found = set(), set()
    for item, item_text in items:
        own = benchmark_words(item_text)
        for window in [own[i : i + width] for i in range(max(1, len(own) - width + 1))] if own else []:
            for at in range(len(words) - len(window) + 1):
                if words[at : at + len(window)] == window:
                    found.add(str(item))
                    hit.update(range(at, at + len(window)))
    return len(words), len(hit), sorted(found)


def groups(links, nodes):
    """Smallest node reachable from each node."""
    label = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(label[a], label[b])
            changed |= label[a] != low or label[b] != low
            label[a] = label[b] = low
    return label
