"""Chat windows, WARC bundles and URL rules over small invented rows."""

from __future__ import annotations

from basingrid.llm import chat, url_filter, warc


def test_windows_hold_every_turn_and_target_once(spark):
    # Invented turns with the control strings of several templates.
    odd = ["</s>[INST] ok [/INST]", "<|im_end|><⁠|x", "<<SYS>> a <</SYS>>", "", None, "plain <tag> [1]"]
    rows = [(1, 0, "system", "be brief")] + [(1, i, ("user", "assistant")[i % 2], f"{odd[i % 6] or ''} word" * 9) for i in range(1, 60)]
    rows += [(2, 0, "assistant", None), (2, None, None, "x"), (3, 1, "user", "same"), (3, 1, "user", "same")]
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), window=200, history=80)
    found = windows.orderBy("conv_id", "window").collect()
    turns = [turn for row in found if row.conv_id == 1 for turn in chat.read_turns(row.text, row.n_repeated)]
    assert turns == [(role, text) for _, _, role, text in rows[:60]]
    loss = [chat.unescape(row.text[a:b]) for row in found if row.conv_id == 1 for a, b in row.loss]
    assert loss == [text for role, text in turns if role == "assistant"]
    later = [row for row in found if row.conv_id == 1][1:]
    assert later and all(chat.read_turns(row.text, 0)[0] == ("system", "be brief") and row.n_repeated > 0 for row in later)
    assert {row.conv_id: row.n_turns for row in chat.conversation_digests(windows).collect()} == {1: 60, 2: 2, 3: 2}


def test_windows_keep_the_token_budget(spark):
    # Invented turns of 1 to 30 signs, some of them without spaces, and one turn longer than a window.
    rows = [(1, 0, "system", "brief")] + [(1, i, ("user", "assistant")[i % 2], ("字" if i % 3 else "a ") * (i * 7 % 30 + 1)) for i in range(1, 900)]
    rows[500] = (1, 500, "user", "long " * 60)
    windows = chat.chat_windows(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), window=150, history=60)
    found = [(chat.read_turns(row.text, 0), row.n_repeated) for row in windows.orderBy("window").collect()]
    assert [turn for turns, repeated in found for turn in turns[repeated:]] == [row[2:] for row in rows]
    size = lambda turns: sum(len((role + text).encode()) + chat.TURN_TOKENS for role, text in turns)
    assert size([row[2:] for row in rows]) > chat.SECTION_WINDOWS * 150
    assert [turns[-1][1] for turns, _ in found if size(turns) > 150] == ["long " * 60]
    assert all(turns[0] == ("system", "brief") and size(turns[1:repeated]) <= 60 for turns, repeated in found[1:])
    assert sum(repeated > 1 for _, repeated in found) > len(found) / 3


def test_archives_round_trip(spark, scratch):
    long = "ü" * 80
    rows = [(4, "http://a/", long), (2, "http://b/\r\nX: y", long), (3, None, None), (5, "http://c/", "short"), (6, "http://c/", "short")]
    rows += [(10 + i, "http://d/", f"{i}" * 400_000) for i in range(6)]
    index = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), f"{scratch}/bundles")
    found = {r.page_id: (r.record_type, r.refers_to, r.payload_bytes, r.payload) for r in warc.read_archives(index).collect()}
    assert found.pop(4) == ("revisit", 2, 160, None)
    assert found == {key: ("response", None, len((text or "").encode()), (text or "").encode()) for key, _, text in rows[1:]}
    frames = {(r.bundle, r.frame_offset, r.frame_bytes) for r in index.collect()}
    assert frames == {(path, *frame) for path in {f[0] for f in frames} for frame in warc.seek_table(path)}


def test_blocks_reach_aliases_unless_allowed(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "http://bad.org/x", ""), (2, "http://mirror.info/y", link.format("http://bad.org/x")),
            (3, "http://far.info/z", '<meta http-equiv="refresh" content="0; url=http://mirror.info/y">'),
            (4, "http://good.net/a", link.format("http://bad.org/b")), (5, "http://other.info/c", link.format("http://good.net/a")),
            (6, None, None), (7, "no url", ""), (8, "HTTP://WWW.Bad.org:80?q", ""), (9, "http://sub.bad.org/x", None)]
    rules = [("block", "bad.org", "/"), ("allow", "good.net", "/"), ("allow", "sub.bad.org", "/x")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), rules).collect()
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judged}
    assert found == {
        1: ("bad.org", "/x", "bad.org/", "block"), 2: ("mirror.info", "/y", None, "block"), 3: ("far.info", "/z", None, "block"),
        4: ("good.net", "/a", "good.net/", "allow"), 5: ("other.info", "/c", None, "allow"), 6: ("", "", None, "allow"),
        7: ("", "", None, "allow"), 8: ("www.bad.org:80", "", None, "allow"), 9: ("sub.bad.org", "/x", "sub.bad.org/x", "allow")}


def test_blocks_spare_other_pages_of_a_path(spark):
    link = '<link href="{}" rel="canonical">'
    rows = [(1, "http://site.info/view?id=1", link.format("http://bad.org/x?a=/")), (2, "http://site.info/view?id=2", ""),
            (3, "http://www.site.info/view/?id=1#top", ""), (4, "http://site.info/view", ""), (5, "http://bad.org/y?id=3", "")]
    judged = url_filter.judge_urls(spark.createDataFrame(rows, "page_id long, url string, html string"), [("block", "bad.org", "/")])
    assert {r.page_id: r.verdict for r in judged.collect()} == {1: "block", 2: "allow", 3: "block", 4: "allow", 5: "block"}
