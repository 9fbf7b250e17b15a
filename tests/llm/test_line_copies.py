"""Removal of repeated lines against a plain loop over all documents."""

import random

from bazaar.llm.line_copies import drop_repeated_lines


def plain_result(rows, least=40, documents=5):
    def key(line):
        return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\x0c\r"))

    holders = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= least:
                holders.setdefault(key(line), set()).add(doc_id)
    result = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept = [line for line in lines
                if len(holders.get(key(line), ())) < documents or doc_id == max(holders[key(line)])]
        result[doc_id] = (len(lines), len(lines) - len(kept), "\n".join(kept))
    return result


def test_equals_plain_loop(documents):
    rng = random.Random(11)
    shared = [f"Shared line number {n} É" + "é" * n for n in range(14, 26)]
    rows = []
    for doc_id in range(80):
        lines = rng.choices(shared, k=rng.randrange(6)) + [f"own line {doc_id}", "", "short"]
        rng.shuffle(lines)
        rows.append((doc_id, "\n".join(rng.choice(["", " ", "\t"]) + rng.choice([line, line.upper().replace("É", "é")])
                                        for line in lines)))
    rows += [(100, None), (101, ""), (102, "\n\n"), (103, shared[-1]), (104, "\n".join([shared[-1]] * 3000))]
    rng.shuffle(rows)
    found = {r.doc_id: (r.n_lines, r.n_dropped, r.text or "") for r in drop_repeated_lines(documents(*rows)).collect()}
    assert found == plain_result(rows)
    assert sum(dropped for _, dropped, _ in found.values()) > 50


def test_odd_rows(documents):
    line = "a line that is long enough to be looked at, and repeated"
    rows = documents(*[(n, line) for n in range(4)], (None, line), (None, line))
    assert [r.n_dropped for r in drop_repeated_lines(rows).collect()] == [0] * 6
    again = documents(*[(n, line) for n in (1, 1, 2, 3, 4, 5)]).withColumnRenamed("source", "n_lines")
    result = drop_repeated_lines(again)
    assert result.columns == ["doc_id", "text", "lang", "n_chars", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.text) for r in result.collect()) == [
        (1, ""), (1, ""), (2, ""), (3, ""), (4, ""), (5, line)]
    copies = drop_repeated_lines(documents(*[(n, line) for n in (1, 1, 2, 3, 4)]))
    assert [r.text for r in copies.collect()] == [line] * 5  # only four documents hold it
    assert drop_repeated_lines(rows.limit(0)).count() == 0
