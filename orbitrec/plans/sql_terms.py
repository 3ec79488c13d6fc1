"""Portable SQL snippets for the expected-result queries written beside each job.

These queries state, in plain SQL over the input tables, what a job
returns; tests run them with DuckDB and compare. These helpers spell out the
unrolled vector arithmetic in that dialect (1-based list indexing), folding
sums left to right exactly as the engine does, so distances agree bit for bit.
"""

from __future__ import annotations


def item(v: str, k: int) -> str:
    return f"{v}[{k + 1}]"


def sq_dist(a: str, b: str, rank: int) -> str:
    return "(" + " + ".join(f"(({item(a, k)} - {item(b, k)}) * ({item(a, k)} - {item(b, k)}))" for k in range(rank)) + ")"


def sq_norm(v: str, rank: int) -> str:
    return "(" + " + ".join(f"({item(v, k)} * {item(v, k)})" for k in range(rank)) + ")"


def valid(v: str, rank: int) -> str:
    """A usable vector: non-null, ``rank`` elements, all finite."""
    return (
        f"({v} IS NOT NULL AND len({v}) = {rank} AND "
        f"coalesce(list_bool_and(list_transform({v}, lambda x: x IS NOT NULL AND isfinite(x))), true))"
    )


def u01(seed: str, tag: str, *keys: str) -> str:
    """The md5-keyed uniform draw: first 13 hex digits of md5('seed:tag:k...') / 2^52."""
    text = " || ':' || ".join([f"CAST({seed} AS VARCHAR)", f"'{tag}'"] + [f"CAST({k} AS VARCHAR)" for k in keys])
    return f"(CAST(('0x' || substr(md5({text}), 1, 13)) AS BIGINT) / 4503599627370496.0)"


def usage_rows() -> str:
    return "(SELECT user_id, app_id FROM app_usage WHERE user_id IS NOT NULL AND app_id IS NOT NULL)"


def valid_users(rank: int = 10) -> str:
    return f"(SELECT user_id, features, grad_sq_sum FROM user_factors WHERE {valid('features', rank)})"


def valid_apps(rank: int = 10) -> str:
    return f"(SELECT app_id, features, grad_sq_sum FROM app_factors WHERE {valid('features', rank)})"


def filtered_usage(min_user: int = 10, min_item: int = 10) -> str:
    u = usage_rows()
    return (
        f"(SELECT r.user_id, r.app_id FROM {u} r "
        f"WHERE r.user_id IN (SELECT user_id FROM {u} GROUP BY user_id HAVING count(*) >= {min_user}) "
        f"AND r.app_id IN (SELECT app_id FROM {u} GROUP BY app_id HAVING count(*) >= {min_item}))"
    )


def split_rows(rows: str, item: str, seed: int = 42) -> str:
    """Rows of ``rows (user_id, <item>)`` with occurrence numbers and the keyed split."""
    draw = u01(str(seed), "split", "user_id", item, "occurrence")
    return (
        f"(SELECT user_id, {item}, occurrence, CASE WHEN {draw} < 0.8 THEN 'train' ELSE 'valid' END AS split FROM "
        f"(SELECT user_id, {item}, CAST(row_number() OVER (PARTITION BY user_id, {item}) - 1 AS INTEGER) AS occurrence "
        f"FROM {rows}))"
    )


def held_out(split: str, item: str) -> str:
    """Held-out ``(user_id, <item>, n_valid, in_catalog)`` of users who also train,
    minus items the user trains on."""
    return f"""(WITH s AS {split},
      pairs AS (SELECT user_id, {item}, count(*) FILTER (WHERE split = 'train') AS n_train,
                       count(*) FILTER (WHERE split = 'valid') AS n_valid FROM s GROUP BY user_id, {item}),
      cat AS (SELECT DISTINCT {item} FROM pairs WHERE n_train > 0)
      SELECT user_id, {item}, n_valid, {item} IN (SELECT {item} FROM cat) AS in_catalog FROM pairs
      WHERE n_valid > 0 AND n_train = 0 AND user_id IN (SELECT user_id FROM pairs WHERE n_train > 0))"""


def holdout(split: str, item: str) -> str:
    """The holdout table ``(user_id, train_items, test_items)`` from split rows."""
    return f"""(WITH s AS {split}, h AS {held_out(split, item)},
      tr AS (SELECT user_id, list_sort(list({item})) AS train_items FROM s WHERE split = 'train' GROUP BY user_id),
      te AS (SELECT s.user_id, list_sort(list(s.{item})) AS test_items FROM s
             JOIN h ON s.user_id = h.user_id AND s.{item} = h.{item}
             WHERE s.split = 'valid' AND h.in_catalog GROUP BY s.user_id)
      SELECT tr.user_id, tr.train_items, te.test_items FROM tr JOIN te ON tr.user_id = te.user_id)"""


def holdout_ranks(hold: str, users: str, items: str, item: str, rank: int) -> str:
    """``(user_id, <item>, n_entries, rank)`` for held-out entries with vectors.

    ``users (user_id, features)`` and ``items (<item>, features)`` are the
    usable vectors; ``items`` is the catalogue.
    """
    return f"""(WITH h AS (SELECT * FROM {hold} WHERE user_id IN (SELECT user_id FROM {users})),
      e AS (SELECT user_id, {item}, count(*) AS n_entries FROM (SELECT user_id, unnest(test_items) AS {item} FROM h)
            WHERE {item} IN (SELECT {item} FROM {items}) GROUP BY user_id, {item}),
      d AS (SELECT e.user_id, e.{item}, e.n_entries, {sq_dist('u.features', 'a.features', rank)} AS d
            FROM e JOIN {users} u ON u.user_id = e.user_id JOIN {items} a ON a.{item} = e.{item}),
      c AS (SELECT h.user_id, {sq_dist('u.features', 'a.features', rank)} AS dj
            FROM h JOIN {users} u ON u.user_id = h.user_id CROSS JOIN {items} a
            WHERE NOT list_contains(h.train_items, a.{item}) AND NOT list_contains(h.test_items, a.{item}))
      SELECT d.user_id, d.{item}, d.n_entries, count(c.dj) AS rank
      FROM d LEFT JOIN c ON c.user_id = d.user_id AND c.dj <= d.d GROUP BY d.user_id, d.{item}, d.n_entries)"""


def holdout_scores(ranks: str) -> str:
    return (
        f"(SELECT user_id, sum(n_entries) AS n_items, sum(n_entries / log2(rank + 2)) / sum(n_entries) AS score "
        f"FROM {ranks} GROUP BY user_id)"
    )


def holdout_summary(scores: str) -> str:
    return (
        f"(SELECT count(*) AS n_users, coalesce(sum(n_items), 0) AS n_entries, avg(score) AS holdout_score "
        f"FROM {scores})"
    )


def pair_losses(pairs: str, users: str, items: str, item: str, rank: int) -> str:
    """``(user_id, <item>, n_rows, rank, max_gap, loss)`` for training pairs with vectors."""
    return f"""(WITH p AS (SELECT * FROM {pairs} WHERE user_id IN (SELECT user_id FROM {users})
                          AND {item} IN (SELECT {item} FROM {items})),
      d AS (SELECT p.user_id, p.{item}, p.n_rows, {sq_dist('u.features', 'a.features', rank)} AS d
            FROM p JOIN {users} u ON u.user_id = p.user_id JOIN {items} a ON a.{item} = p.{item}),
      o AS (SELECT u.user_id, {sq_dist('u.features', 'a.features', rank)} AS dj
            FROM {users} u CROSS JOIN {items} a
            WHERE u.user_id IN (SELECT user_id FROM p)
              AND NOT EXISTS (SELECT 1 FROM p WHERE p.user_id = u.user_id AND p.{item} = a.{item})),
      r AS (SELECT d.user_id, d.{item}, count(o.dj) AS rank FROM d LEFT JOIN o ON o.user_id = d.user_id AND o.dj <= d.d
            GROUP BY d.user_id, d.{item}),
      m AS (SELECT user_id, min(dj) AS m FROM o GROUP BY user_id)
      SELECT d.user_id, d.{item}, d.n_rows, r.rank,
             CASE WHEN m.m IS NULL THEN 0.0 ELSE greatest(0.0, d.d - m.m) END AS max_gap,
             (CASE WHEN m.m IS NULL THEN 0.0 ELSE greatest(0.0, d.d - m.m) END) * log2(r.rank + 2) AS loss
      FROM d JOIN r ON r.user_id = d.user_id AND r.{item} = d.{item} LEFT JOIN m ON m.user_id = d.user_id)"""


def train_loss(losses: str) -> str:
    return f"(SELECT sum(n_rows) AS n_rows, sum(loss * n_rows) / sum(n_rows) AS train_loss FROM {losses})"
