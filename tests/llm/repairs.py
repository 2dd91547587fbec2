"""Reference implementation of conversation repair: uniform-cost search over edit sequences, with ties in ASCII order."""

import hashlib
import heapq
import re
from collections.abc import Iterable
from itertools import pairwise

VALID_ROLES_PATTERN = re.compile("(s?(ua)+)?")
VALID_ROLES_PREFIX_PATTERN = re.compile("s?(ua)*u?")
ENDINGS = [["."], ["!"], ["?"]]


def find_faults(rows: list[tuple]) -> list[str | None]:
    faults, seen = [], set()
    for _, role, text in rows:
        non_whitespace = re.findall(r"[^\x20\x09-\x0D]", text)
        checks = {
            "blank": not non_whitespace,
            "duplicate": (role, text) in seen,
            "truncated": non_whitespace[-1:] not in ENDINGS,
        }
        faults.append(next((name for name, applies in checks.items() if applies), None))
        seen.add((role, text))
    return faults


def find_min_cost_repair(rows: list[tuple]) -> tuple[int, str, tuple]:
    """Return the minimum cost, edit sequence and repaired (role, text) turns for ordered (turn, role, text) rows."""
    faults = find_faults(rows)
    queue = [(0, "", 0, "", ())]
    best_by_state = {}
    while True:
        cost, edits, index, role_codes, turns = heapq.heappop(queue)
        # Expand a later, equal-cost path to the same state only if the earlier edit sequence is a prefix of it.
        best = VALID_ROLES_PREFIX_PATTERN.fullmatch(
            role_codes
        ) and best_by_state.setdefault((index, role_codes[-1:]), (cost, edits))
        if not best or cost > best[0] or not edits.startswith(best[1]):
            continue
        if index == len(rows) and VALID_ROLES_PATTERN.fullmatch(role_codes):
            return cost, edits, turns
        candidates = [("I", 3, 0, (role, "")) for role in ("user", "assistant")]
        if index < len(rows):
            (_, role, text), truncation_penalty = rows[index], 3 * (
                faults[index] == "truncated"
            )
            heapq.heappush(queue, (cost + 4, edits + "D", index + 1, role_codes, turns))
            if faults[index] in (None, "truncated"):
                candidates.append(("K", truncation_penalty, 1, (role, text)))
                candidates += [
                    ("R", 3 + truncation_penalty, 1, (new_role, text))
                    for new_role in ("user", "assistant")
                ]
        for edit, edit_cost, step, turn in candidates:
            heapq.heappush(
                queue,
                (
                    cost + edit_cost,
                    edits + edit,
                    index + step,
                    role_codes + f"{turn[0]}?"[0],
                    (*turns, turn),
                ),
            )


def repair_digest(rows: Iterable[tuple]) -> tuple:
    """Summarize the repair of one conversation's (turn, role, text) rows.

    Return the counts of missing, blank, duplicate and truncated turns and of invalid role transitions,
    followed by the repair cost, the edit sequence and the digest of the repaired conversation.
    """
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    turn_numbers = {turn for turn, _, _ in rows} - {None}
    faults = find_faults(rows)
    missing_turns = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, edits, turns = find_min_cost_repair(rows)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    return (
        missing_turns,
        *map(faults.count, ("blank", "duplicate", "truncated")),
        invalid_transitions,
        cost,
        edits,
        digest,
    )
