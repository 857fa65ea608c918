"""Token ids, pseudonyms, boilerplate lines, benchmark leaks and URLs against plain Python."""

from __future__ import annotations

import random
import re

import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from roadmart.llm import byte_bpe, decontamination, line_dedup, pseudonyms, url_filter


@pytest.fixture(scope="module")
def ranks():
    return byte_bpe.read_ranks(byte_bpe.default_rank_file())


def test_token_ids_equal_step_by_step_merging(ranks):
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    coder, rng = byte_bpe.ByteBpe(ranks), random.Random(7)
    letters = "aabcdeeiinorsttth  \n\t'’é漢🙂=-_0012.,!"
    texts = ["", " " * 3000, "=-" * 900, "aaaa" * 500, "don't  stop\r\n\n <|endoftext|>"]
    texts += ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(4000)]
    for text in texts:
        ids = coder.encode(text)
        assert ids.tolist() == library.encode_ordinary(text)
        assert coder.decode(ids) == text.encode()


def test_token_columns(ranks, odd_documents, no_documents):
    rows = odd_documents.select("text", byte_bpe.token_ids(odd_documents, ranks).alias("ids"),
                                byte_bpe.round_trip(odd_documents, ranks).alias("sums"),
                                F.sha2(F.coalesce("text", F.lit("")), 256).alias("sha")).collect()
    assert all(r.sums.decoded_sha256 == r.sha and r.sums.n_tokens == len(r.ids) for r in rows)
    assert no_documents.select(byte_bpe.token_ids(no_documents, ranks)).count() == 0


def test_pipeline_decodes_its_tokens(spark, ranks, odd_documents, no_documents):
    def rows(docs, *columns):
        return sorted(map(repr, docs.select("doc_id", *columns).collect()))

    done = corpus_pipeline.to_tokens(spark, odd_documents, "")
    assert rows(done, "decoded_sha256") == rows(
        odd_documents, F.sha2(F.coalesce("text", F.lit("")), 256).alias("decoded_sha256"))
    assert rows(done, "tokens") == rows(odd_documents, byte_bpe.token_ids(odd_documents, ranks).alias("tokens"))
    assert corpus_pipeline.to_tokens(spark, no_documents, "").count() == 0


# Numbers made up for this test; none belongs to anyone.
PERSONAL = ["4539578763621486", "4539 5787 6362 1486", "378282246310005", "+1 (606) 555-7814", "606-555-7814", "10.0.255.7",
            "123-45-6789", "2019-02-28", "2000/02/29", "12/31/1999", "1850-06-01", "2100-12-31", "1492-10-12", "0001-01-01", "9999-12-31",
            "+49 30 12345678", "+351 21 555 0199", "+44 (0)20 79460000", "0171 2345678", "01 23 45 67 89"]
NOT_PERSONAL = ["4539578763621487", "999.1.1.1", "000-12-3456", "2019-02-30", "13/45/2001", "12345", "v1.2.3.4.5", "+12 34", "DE88370400440532013000", "106-055-7814"]


def luhn(digits):
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def test_pseudonyms_keep_their_format_and_can_be_turned_back(spark):
    texts = [f"Call {v}, or {v}." for v in PERSONAL] + [f"See {v} there" for v in NOT_PERSONAL] + ["mail a.b@mail.example.com!"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    rows = {r.doc_id: r for r in hidden.collect()}
    for i, value in enumerate(PERSONAL):
        a, b = re.fullmatch(r"Call (.+), or (.+)\.", rows[i].text).groups()
        assert a == b != value and rows[i].replaced_values == 2, value
        if value != "10.0.255.7":
            assert re.sub(r"\d", "9", a) == re.sub(r"\d", "9", value)
        if len(re.sub(r"\D", "", value)) > 14:
            assert luhn(re.sub(r"\D", "", a))
    for i in range(len(PERSONAL), len(texts) - 1):
        assert rows[i].text == texts[i] and rows[i].replaced_values == 0
    assert re.fullmatch(r"mail user-\w{16}@example\.invalid!", rows[len(texts) - 1].text)
    again = {r.doc_id: r.text for r in pseudonyms.pseudonymise(hidden, "key", back=True).collect()}
    assert [again[i] for i in range(len(texts) - 1)] == texts[:-1]


def test_cards_beside_other_numbers_are_replaced(spark):
    # Numbers made up for this test; none belongs to anyone.
    card, amex, long_card = "4539 5787 6362 1486", "3782 822463 10005", "6304 5787 6362 1486 120"
    long_card = next(c for i in range(10) if luhn(re.sub(r"\D", "", c := long_card[:-1] + str(i))))
    cases = [(before, c, after) for c in (card, card.replace(" ", ""), card.replace(" ", "-"), amex)
             for before, after in (("", " 12/27"), ("", " 123"), ("3 ", ""), ("2 ", " 123 12/27"), ("12 345 ", " 6"), ("", " " + card))]
    cases += [("", long_card, ""), ("", "45395 78763 621486", "")]
    docs = spark.createDataFrame([(i, f"pay {''.join(c)}.") for i, c in enumerate(cases)], "doc_id long, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    for r in hidden.collect():
        before, value, after = cases[r.doc_id]
        new = r.text[4 + len(before):][:len(value)]
        assert r.text.startswith(f"pay {before}") and new != value and luhn(re.sub(r"\D", "", new)), (cases[r.doc_id], r.text)
        assert re.sub(r"\d", "9", new) == re.sub(r"\d", "9", value)
        assert r.text.endswith(f"{after}.") != (after == " " + card), r.text
    assert pseudonyms.pseudonymise(hidden, "key", back=True).select(*docs.columns).exceptAll(docs).count() == 0


def test_account_numbers_stay_valid(spark):
    # Published examples of the number format; none is in use.
    numbers = ["DE89 3704 0044 0532 0130 00", "DE89370400440532013000", "GB82 WEST 1234 5698 7654 32", "ES91 2100 0418 4502 0005 1332",
               "FR14 2004 1010 0505 0001 3M02 606", "NO93 8601 1117 947"]
    docs = spark.createDataFrame([(i, f"to {v}.") for i, v in enumerate([*numbers, "AB12 4539 5787 6362 1486"])], "doc_id long, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    rows = {r.doc_id: r.text for r in hidden.collect()}
    for i, old in enumerate(numbers):
        new = rows[i][3:-1]
        solid = new.replace(" ", "")
        assert new != old and new[:2] == old[:2] and re.sub(r"\d", "9", new) == re.sub(r"\d", "9", old)
        assert int("".join(str(int(c, 36)) for c in solid[4:] + solid[:4])) % 97 == 1
    assert rows[0].replace(" ", "") == rows[1].replace(" ", "")
    assert rows[6].startswith("to AB12 ") and rows[6] != "to AB12 4539 5787 6362 1486." and luhn(re.sub(r"\D", "", rows[6][8:]))
    assert pseudonyms.pseudonymise(hidden, "key", back=True).select(*docs.columns).exceptAll(docs).count() == 0


def test_columns_of_the_caller_are_kept(spark):
    names = ["_row", "_old", "_new", "_by", "_leaked", "_kept", "_widespread", "_copy"]
    docs = spark.createDataFrame([(i, f"a line\nown text {i} of 2020-01-0{i}", f"s{i}", *names) for i in (1, 2)],
                                 f"doc_id long, text string, source string, {', '.join(n + ' string' for n in names)}")
    items = spark.createDataFrame([(1, "own text 2")], "item_id long, text string")
    url = url_filter.judge(docs.withColumnRenamed("text", "url"), (), ([0.0] * url_filter.BUCKETS, -1.0))
    results = [pseudonyms.pseudonymise(docs, "key"), line_dedup.remove_widespread_lines(docs, min_sites=2),
               decontamination.remove_contaminated(docs, items), corpus_pipeline.drop_near_copies(spark, docs, ""), url]
    for result in results:
        rows = result.select(*names).collect()
        assert rows and all(list(r) == names for r in rows)


def test_dates_of_all_formats_are_replaced(spark):
    dates = ["31.12.2020", "31/12/2020", "31-12-2020", "3/4/2020", "3.4.2020", "13/4/1999", "4/13/1999", "03.04.2020",
             "1.10.1950", "12/3/2020", "2020-3-4", "29.2.2000", "30/9/1850"]
    wrong = ["31.02.2020", "32/12/2020", "13/13/2020", "0.4.2020", "29/2/2001", "1.2.2020.5"]
    docs = spark.createDataFrame([(i, f"am {v}.") for i, v in enumerate(dates + wrong)], "doc_id long, text string")
    hidden = pseudonyms.pseudonymise(docs, "key")
    for r in hidden.collect():
        value = (dates + wrong)[r.doc_id]
        assert (r.text != f"am {value}.") == (value in dates) == r.replaced_values, (value, r.text)
        assert re.sub(r"\d", "9", r.text) == re.sub(r"\d", "9", f"am {value}.")
    assert pseudonyms.pseudonymise(hidden, "key", back=True).select(*docs.columns).exceptAll(docs).count() == 0


def test_feistel_is_a_permutation(spark):
    rows = spark.range(77).select(pseudonyms.feistel(F.col("id"), 7, 11, "k", "test").alias("new")).collect()
    values = [r.new for r in rows]
    assert sorted(values) == list(range(77)) != values


def test_pseudonyms_of_odd_rows(odd_documents, no_documents):
    done = pseudonyms.pseudonymise(odd_documents, "key")
    assert done.drop("replaced_values").select(*odd_documents.columns).exceptAll(odd_documents).count() == 0
    assert done.count() == odd_documents.count() and pseudonyms.pseudonymise(no_documents, "key").count() == 0


def test_only_widespread_lines_go(spark):
    rng = random.Random(8)
    lines = [f"made-up line number {i} for this test" for i in range(40)]
    spread = {line: rng.randrange(1, 16) for line in lines}  # distinct sites per line
    docs = [(s * 100 + i, f"own text of document {s} {i}\n {line} \nshort", f"site{s}")
            for i, line in enumerate(lines) for s in range(spread[line]) for _ in range(2)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string")
    rows = line_dedup.remove_widespread_lines(frame).collect()
    assert len(rows) == len(docs)
    for r in rows:
        i, s = r.doc_id % 100, r.doc_id // 100
        gone = spread[lines[i]] >= line_dedup.MIN_SITES
        assert r.removed_lines == gone + 1  # "short" stands on all sites
        assert r.text == f"own text of document {s} {i}" + ("" if gone else f"\n {lines[i]} ")


def test_short_lines_go_and_blank_ones_stay(spark):
    docs = [(s, f"Read more\n\n \t\r\nown {s}\nOk", f"site{s % 8}") for s in range(16)]
    docs += [(s, "Home\n\nOk", f"site{s % 7}") for s in range(16, 30)]
    rows = line_dedup.remove_widespread_lines(spark.createDataFrame(docs, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: (r.text, r.removed_lines) for r in rows} == {
        s: (f"\n \t\r\nown {s}", 2) if s < 16 else ("Home\n", 1) for s in range(30)}


def test_lines_of_odd_rows(odd_documents, no_documents):
    done = line_dedup.remove_widespread_lines(odd_documents, min_sites=2)
    assert done.count() == odd_documents.count()
    assert {r.doc_id for r in done.where("removed_lines > 0").collect()} == {7, 8}
    assert line_dedup.remove_widespread_lines(no_documents).count() == 0


def plain_containment(item, text):
    def shingles(t):
        words = re.findall(r"[^\W_]+", t.lower())
        return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}

    size = min(5, len(re.findall(r"[^\W_]+", item)))
    own = shingles(item) if size else set()
    return len(own & shingles(text)) / len(own) if own else 0


def test_leaks_equal_exact_containment(spark):
    rng = random.Random(9)

    def word():
        return rng.choice("sun moon star sky rain snow wind fog".split()) + rng.choice("abcdefgh")

    items = [(i, " ".join(word() for _ in range(n))) for i, n in enumerate([2, 4, 5, 6, 9, 13, 20, 36, 70, 71, 72, 140])]
    docs = []
    for i in range(80):
        words = items[i % 12][1].split()
        for _ in range(i // 24):  # more and more edits
            words[rng.randrange(len(words))] = word()
        docs.append((i, " ".join(word() for _ in range(rng.randrange(300))) + ".\n" + ", ".join(words).upper() + " " + word()))
    found = {(r.doc_id, r.item_id): r.containment for r in decontamination.contained_items(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")).collect()}
    exact = {(d, i): c for d, t in docs for i, q in items if (c := plain_containment(q, t)) >= 0.8}
    assert found == pytest.approx(exact) and len(exact) > 20


def test_leaks_of_odd_rows(spark, odd_documents, no_documents):
    items = spark.createDataFrame([(1, None), (None, "no id here at all"), (2, ""), (3, "no id here at all"), (3, "one")],
                                  "item_id long, text string")
    found = decontamination.contained_items(odd_documents, items).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(None, None), (None, 3), (4, 3)}
    assert decontamination.remove_contaminated(odd_documents, items).where("doc_id is null").count() == 0
    assert decontamination.remove_contaminated(odd_documents, items.limit(0)).count() == odd_documents.count()
    assert decontamination.contained_items(no_documents, items).count() == 0


def test_url_parts_and_rules(spark):
    rules = (("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"))
    cases = {"http://A.example.COM/en/1?x=/y#z": ("a.example.com", "/en/1", "example.com/en/", "block"),
             "https://www.example.com/en/": ("www.example.com", "/en/", "www.example.com/en/", "allow"),
             "https://badexample.com/en/x": ("badexample.com", "/en/x", "com/", "allow"),
             "http://example.com?q=://b/c": ("example.com", "", None, "allow"), "example.com/en/": ("", "", None, "allow"),
             "://h#/p": ("h", "", None, "allow"), None: ("", "", None, "allow"), "": ("", "", None, "allow")}
    pages = spark.createDataFrame([(u, "clash") for u in cases], "url string, host string")
    model = ([0.0] * url_filter.BUCKETS, -1.0)
    assert {r.url: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge(pages, rules, model).collect()} == cases


def test_url_classifier_on_unseen_hosts(spark):
    """Hosts made up for this test, none of which is in the training table."""
    blocked = ("viagra-shop slot-machines escort-girls malware-download pornhaven torrentz-mirror pokerstars-bonus spielcasino-berlin "
               "sexkontakte adtracking-server buy-steroids-now apuestas-deportivas onlinewetten bestellen-viagra crackz-serial "
               "replica-handbags phish-login xxxtube bettingtips spam-blaster").split()
    allowed = ("botany rivers openstreets stadtwerke-bonn python-docs nature-trails bergwandern mathematics chess-results "
               "sussex-county cookbook redcross railtimes bundestag violin-lessons weaving orchard gardening").split()
    trained = url_filter.example_urls(spark)
    hosts = {r.h for r in trained.select(url_filter.host_of(F.col("url")).alias("h")).collect()}
    assert not hosts & {f"{name}.test" for name in blocked + allowed}
    model = url_filter.train(trained)
    rows = spark.createDataFrame([(name, f"https://www.{name}.example/a/1") for name in blocked + allowed], "name string, url string")
    high = {r.name for r in rows.where(url_filter.blocked_score(F.col("url"), model) >= 0.5).collect()}
    assert len(high & set(blocked)) >= 0.75 * len(blocked) and len(high & set(allowed)) <= 0.06 * len(allowed)
