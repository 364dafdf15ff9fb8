"""Personal data against plain regular expressions; all values are made up for the test."""

import random
import re

from tallyflow.llm.personal_data import KINDS, personal_data

PLAIN = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]"}


def luhn(digits):
    return sum(sum(divmod(2 * int(d), 10)) if i % 2 else int(d) for i, d in enumerate(reversed(digits))) % 10 == 0


def expected(text):
    out = []
    for order, kind in enumerate(KINDS):
        for m in re.finditer(PLAIN[kind], text or ""):
            digits = re.sub("[^0-9]", "", m[0])
            if (kind == "email" or kind == "ip" and all(int(x) <= 255 for x in m[0].split("."))
                    or kind == "card" and 14 <= len(digits) <= 19 and luhn(digits) or kind == "phone" and 10 <= len(digits) <= 15):
                out.append((m.start(), order, m.end()))
    return sorted(out)


def test_fixed_formats(spark):
    rng = random.Random(9)
    bits = ["a", "b.c", "@", "x-y", ".", "_", "%", "1", "25", "255", "256", "0", "007", "-", " ", "  ", "+", "(", ")", "🙂", "é", "\n", "4799134681044206",
            "me@mail.example.com", "1.2.3.4", "+1 (626) 555-5759", "4799 1346 8104 4206", "00000000000000"]
    texts = ["".join(rng.choice(bits) for _ in range(rng.randint(0, 30))) for _ in range(1500)]
    texts += [None, "", "a" * 100_000, "1" * 100_000, "1." * 30_000, "a." * 30_000 + "@x", "+1" + "-" * 50_000]
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fixed string")
    got = {r.doc_id: [tuple(s) for s in r.fixed] for r in personal_data(df).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), (t or "")[:200]


def test_contexts_find_unseen_identifiers(spark):
    rows = [(i, f"é Please call me on +1 (626) 555-{1000 + i} or see Version 2.{i}") for i in range(12)]
    rows += [(20, "you can call me on 626-555-0000 today"), (20, "you can call me on 626-555-0000 today"), (21, "at Version 3.1 of it"),
             (22, "call me on time"), (None, "just call me on x77"), (23, None)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = personal_data(df).collect()
    assert len(got) == len(rows)
    found = {r.doc_id: [tuple(s) for s in r.found] for r in got}
    phone = KINDS.index("phone")
    assert found[20] == [(19, phone, 31)] and found[None] == [(16, phone, 19)]
    assert not any(found[i] for i in [*range(12), 21, 22, 23])
    assert personal_data(df.limit(0)).count() == 0


def test_contexts_find_numbers_in_groups(spark):
    numbers = ["626 555 0000", "(626) 555-0000", "(626) 555.0000", "626 - 555 - 0000", "+1 62 55", "626 555 0000,", "626-555-0000"]
    after = [" today", "", "\n12 of them", "  12 times", " 1.2.3.4", " me2@mail.example.com", " 2nd floor"]
    cases = [(n, a) for n in numbers for a in after]
    rows = [(1000 + i, f"Please call me on +1 (626) 555-{1000 + i}") for i in range(12)]
    rows += [(i, f"call me on {n}{a}") for i, (n, a) in enumerate(cases)]
    got = {r.doc_id: [tuple(s) for s in r.found] for r in personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for i, (n, a) in enumerate(cases):
        assert got[i] == [(11, KINDS.index("phone"), 11 + len(n))], (n, a)
