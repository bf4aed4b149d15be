"""Personal data spans against Python's regular expressions."""

import hashlib
import re
import time

from stockflow.llm.private_data import KINDS, personal_data, redact


def plain_spans(text):
    def luhn(digits):
        total = 0
        for i, d in enumerate(reversed(digits)):
            d = int(d) * (1 + i % 2)
            total += d - 9 * (d > 9)
        return total % 10 == 0

    digits = lambda v: re.sub("[^0-9]", "", v)
    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(digits(v)) <= 19 and luhn(digits(v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(digits(v)) <= 15),
    }
    found = [(m.start(), KINDS.index(k), m.end()) for k, (p, right) in rules.items() for m in re.finditer(p, text or "") if right(m[0])]
    return [(KINDS[rank], start, end) for start, rank, end in sorted(found)]


def check(row, text):
    spans = plain_spans(text)
    joined = ",".join(f"{k}:{a}:{b}" for k, a, b in spans)
    assert row.base_sha256 == hashlib.sha256(joined.encode()).hexdigest(), (text[:200], row.spans, joined)
    assert [row[f"n_{k}"] for k in KINDS] == [sum(s[0] == k for s in spans) for k in KINDS]
    assert set(filter(None, joined.split(","))) <= set(row.spans.split(","))
    return [s for s in row.spans.split(",") if s.startswith("secret")]


def test_whole_table(spark, data_dir):
    for folder in ("sf0.01", "sf0.1"):
        texts = {r.doc_id: r.text for r in spark.read.parquet(f"{data_dir}/{folder}/documents.parquet").collect()}
        rows = personal_data(spark, f"{data_dir}/{folder}").collect()
        assert len(rows) == len(texts)
        secrets = 0
        for row in rows:
            for span in check(row, texts[row.doc_id]):
                _, a, b = span.split(":")
                assert re.search(r"(password|token|key|secret)\W*$", texts[row.doc_id][: int(a)], re.I)
                secrets += 1
        assert secrets >= 0.95 * sum(len(re.findall(r"password=|token = ", t)) for t in texts.values())


# Made-up personal data that belongs to nobody.
TEXTS = [
    None, "", "é a.b@c.d_e@f.g @x.y a@b a@b.c.", "1.2.3.4.5.6.7.8 300.1.1.1 0001.002.3.4 99999999999.1.1.1", "4111 1111-1111 1111 and 4111111111111112",
    "+1 (988) 555-2485, +12 +1234567890123456", "9" * 60_000 + " " + "a." * 30_000 + " " + "(" * 20_000, "x@y.zz " * 300,
    "password=b7db7aa4a5fcc78305 then 12345678 and token: \"0cab398dc11d1a2a11dc6572c8df8bd2\"", "+4111111111111111, 1.2.3.4",
]


def test_odd_rows(spark, tmp_path):
    rows = [(i, t, "x") for i, t in enumerate(TEXTS)] + [(None, "a@b.c", "x"), (8, TEXTS[8], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, base string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = personal_data(spark, str(tmp_path)).collect()
    assert len(got) == len(rows)
    for row in got:
        check(row, "a@b.c" if row.doc_id is None else TEXTS[row.doc_id])
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert redact(docs).columns == docs.columns
    assert clean[0] is None and clean[1] == "" and clean[None] == "[email]"
    assert clean[8] == 'password=[secret] then 12345678 and token: "[secret]"'
    assert clean[9] == "+[card], [ip]"
    assert redact(docs.limit(0)).count() == 0


def test_values_of_telling_names_need_no_digits_or_length(spark):
    # Made-up secrets that belong to nobody.
    texts = ["password: correcthorse.", "pwd=abc123", "Her pin: 4821, she said", 'secret = "p@ss!word"', "time: noon and size=12", "the secret garden is the key to it"]
    texts += [f"password={i:x}b7db7aa4a5fcc7830{i}a and order {10_000_000 + i} of page-{i:06}" for i in range(50)]
    clean = {r.i: r.text for r in redact(spark.createDataFrame(list(enumerate(texts)), "i int, text string")).collect()}
    assert [clean[i] for i in range(6)] == ["password: [secret].", "pwd=[secret]", "Her pin: [secret], she said", 'secret = "[secret]"', *texts[4:6]]


def test_time_grows_with_the_length_of_a_text(spark, tmp_path):
    # Made-up numbers and addresses that belong to nobody.
    numbers = " ".join(str(10_000_000 + i) for i in range(200_000))
    mixed = " ".join(f"a{i}@b.cd 4111 1111 1111 1111; pin: {i:04} x{i:09}" for i in range(20_000))
    docs = spark.createDataFrame([(0, numbers), (1, mixed)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    started = time.monotonic()
    rows = {r.doc_id: r for r in personal_data(spark, str(tmp_path)).collect()}
    clean = {r.doc_id: r.text for r in redact(docs).collect()}
    assert time.monotonic() - started < 120
    check(rows[0], numbers)
    assert len(check(rows[1], mixed)) >= 20_000
    assert clean[1].startswith("[email] [card]; pin: [secret] ") and clean[1].count("[email] [card]; pin: [secret]") == 20_000
