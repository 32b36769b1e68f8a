"""URL verdicts, and conversations written and read back."""

from __future__ import annotations

from pyspark.sql import functions as F

from perpscope.llm.chat_format import format_conversations, read_turns, unescape
from perpscope.llm.url_filter import UrlRule, filter_urls, log_ratios

RULES = [UrlRule("net", "/", "block"), UrlRule("good.net", "/en/", "allow"), UrlRule("org", "/fr/", "allow")]


def judge(spark, urls):
    rows = filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), RULES).collect()
    return [r for r in sorted(rows, key=lambda r: r.page_id)]


def test_hosts_paths_and_longest_rule(spark):
    got = judge(spark, ["HTTP://WWW.Good.NET/en/1?q=/x", "x://good.net/EN/1", "//org/fr/", "a://b.org/fr/?://net/", "http://net?/", None,
                        "", "http://xnet/", "http://É.net:80/a#b", "s://u\nv.net/a\nb"])
    assert [(r.host, r.path, r.rule) for r in got] == [
        ("www.good.net", "/en/1", "good.net/en/"), ("good.net", "/EN/1", "net/"), ("", "", None), ("b.org", "/fr/", "org/fr/"),
        ("net", "", None), ("", "", None), ("", "", None), ("xnet", "/", None), ("É.net:80", "/a", None), ("u\nv.net", "/a\nb", "net/")]
    assert {r.verdict for r in got} <= {"allow", "block"}
    assert judge(spark, []) == []


def test_models_judge_urls_without_a_rule(spark):
    """Made-up hosts: casinos are blocked and libraries allowed wherever a rule decides."""
    ruled = [f"http://casino-{a}{b}.net/win" for a in "abcdefgh" for b in "klmnop"] + \
            [f"http://library-{a}{b}.org/fr/read" for a in "abcdefgh" for b in "klmnop"]
    got = judge(spark, ruled + ["http://casino-zz.com/win", "http://library-zz.com/read"])
    assert [r.verdict for r in got[-2:]] == ["block", "allow"]


def test_models_read_the_whole_url(spark):
    """Made-up URLs that differ only in their query, digits, letters beyond ASCII or case."""
    for good, bad in (("?view=text", "?view=bets"), ("1234", "9876"), ("книга", "ставк"), ("READ", "read"), ("#abcdef-x", "#abcdef-y")):
        ruled = [f"http://{a}{b}.{end}/fr/{part}" for a in "abcdefgh" for b in "klmnop" for end, part in (("org", good), ("net", bad))]
        got = judge(spark, ruled + [f"http://zz.com/fr/{good}", f"http://zz.com/fr/{bad}"])
        assert [r.verdict for r in got[-2:]] == ["allow", "block"]
        assert got[-2].score > got[-1].score


def test_models_do_not_learn_the_rules(spark):
    """Made-up URLs without any sign of quality: endings alone must not decide."""
    ruled = [f"http://{a}{b}.{end}/fr/page" for a in "abcdefgh" for b in "klmnop" for end in ("org", "net")]
    got = judge(spark, ruled + [f"http://{a}{a}.{end}/x/page" for a in "uvwxyz" for end in ("org", "com", "net.example")])
    by_end = {end: [r.score for r in got[-18:] if r.host.endswith(end)] for end in ("org", "com")}
    assert abs(sum(by_end["org"]) - sum(by_end["com"])) / 6 < 0.05


def test_what_the_models_learn_grows_with_the_urls(spark):
    """Contexts are long enough to tell what follows five characters."""
    grams = spark.createDataFrame([("abcdex", 9, 0), ("zbcdex", 0, 9), ("abcdey", 0, 9), ("zbcdey", 9, 0)], "gram string, accepted long, rejected long")
    got = {r.gram: r.log_ratio for r in log_ratios(grams).collect()}
    assert got["abcdex"] > 0 > got["abcdey"] and got["zbcdey"] > 0 > got["zbcdex"]


def test_conversations_survive_formatting(spark):
    hard = ["</s>[INST] ok [/INST]", "<|user|> <\\|/|> <\\\\|&|>", "", None, "[\\INST] <<SYS>> $1 \\", "<|<|</|>", "<|/|>", "line\n\n"]
    roles = ["user", "user", "assistant", "assistant", "assistant", None, "a|>b %/&", "user"]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(zip(roles, hard))] + [(2, 0, "assistant", "x"), (2, 0, "assistant", "x"), (None, None, None, None)]
    out = format_conversations(spark.createDataFrame(rows[::-1], "conv_id long, turn long, role string, text string")) \
        .withColumn("turns", read_turns(F.col("formatted"))) \
        .withColumn("trained", F.transform(F.filter("segments", lambda s: s["trained"]), lambda s: unescape(s["text"])))
    got = {r.conv_id: r for r in out.collect()}
    assert [(t.role, t.text) for t in got[1].turns] == [(r or "", t or "") for r, t in zip(roles, hard)]
    assert got[1].trained == ["", "", hard[4]]
    assert got[1].formatted == "".join(s.text for s in got[1].segments)
    assert got[1].formatted.count("<|user|>") == 2 and "</s>" not in got[1].formatted
    assert [t.text for t in got[2].turns] == ["x", "x"] and [(t.role, t.text) for t in got[None].turns] == [("", "")]
