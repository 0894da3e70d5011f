import hashlib
import random

from curata.llm.prefix_tree import SpillingQueue, build_prefix_tree, digest_ends


def plain(conversations):
    """The same tree over a dict of conv_id to its list of (role, text)."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    out = []
    for node, convs in members.items():
        subtree = [n for n in members if n[:len(node)] == node]
        children = lambda n: [m for m in members if len(m) == len(n) + 1 and m[:len(n)] == n]
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(node))
        out.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), len(children(node)),
                    sum(not children(n) for n in subtree), sum((len(members[n]) - 1) * len(n[-1][1]) for n in subtree if n),
                    hashlib.sha256(ends.encode()).hexdigest() if ends else None))
    return sorted(out, key=str)


def tree(spark, conversations, **options):
    rows = [(c, n, role, text, "x") for c, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, node string").repartition(3)
    nodes, ends = build_prefix_tree(turns, spark.createDataFrame([(c,) for c in conversations], "conv_id long"), **options)
    found = nodes.join(digest_ends(ends), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "digest")
    return sorted((tuple(r) for r in found.collect()), key=str)


def invented(rng, count):
    """Made-up chats that share their first turns."""
    turns = [("user", "héllo"), ("user", "hi"), ("assistant", "hi"), ("", ""), ("system", "be brief " * 9)]
    out = {i: [rng.choice(turns[:1 + i % 5]) for _ in range(rng.randrange(7))] for i in range(count)}
    return out | {1000 + i: [turns[4], turns[0], turns[2]] for i in range(count // 2)}


def test_equals_plain_tree(spark):
    conversations = invented(random.Random(2), 60) | {-5: [], 7777: [("user", "hi")] * 300}
    want = plain(conversations)
    assert tree(spark, conversations) == want
    assert tree(spark, conversations, queue_limit=2) == want


def test_nulls_and_order(spark):
    rows = [(1, None, "user", None), (1, 5, None, "b"), (1, 2, "user", "a"), (None, 1, "user", "lost")]
    nodes, ends = build_prefix_tree(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string"))
    assert sorted((r.conv_id, r.depth, r.n_convs, r.n_leaves, r.saved_chars) for r in nodes.collect()) == [(1, d, 1, 1, 0) for d in range(4)]
    same, _ = build_prefix_tree(spark.createDataFrame(
        [(2, 0, "user", ""), (2, 1, "user", "a"), (2, 2, "", "b")], "conv_id long, turn int, role string, text string"))
    assert {bytes(r.node) for r in nodes.collect()} == {bytes(r.node) for r in same.collect()}
    assert [r.conv_id for r in ends.collect()] == [1]


def test_no_conversations(spark):
    nodes, ends = build_prefix_tree(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert nodes.count() == 0 and ends.count() == 0 and digest_ends(ends).count() == 0


def test_queue_gives_back_sorted_entries():
    rng = random.Random(1)
    for limit in (1, 3, 50):
        queue, waiting, out, want = SpillingQueue(limit), [], [], []
        for i in range(400):
            if waiting and rng.random() < 0.4:
                want.append(min(waiting))
                waiting.remove(want[-1])
                assert queue.peek() == want[-1]
                out.append(queue.pop())
            else:
                waiting.append((rng.randrange(20), i))
                queue.push(waiting[-1])
        assert out == want
