"""Brute-force reference implementation of conversation repair, used as a test oracle."""

import hashlib
import re
from collections import defaultdict
from itertools import pairwise

from gatehouse.llm.derivations import EditCosts

VALID_ROLE_SEQUENCE = re.compile("(s?(ua)+)?")
VALID_ROLE_PREFIX = re.compile("s?(ua)*u?")


def find_turn_faults(rows: list[tuple[str, str]]) -> list[str | None]:
    faults = []
    for index, (role, text) in enumerate(rows):
        last_char = re.sub(r"[\x20\x09-\x0D]", "", text)[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in rows[:index],
            "truncated": last_char not in ".!?",
        }
        faults.append(
            next((fault for fault, present in checks.items() if present), None)
        )
    return faults


def find_optimal_repair(
    rows: list[tuple[str, str]], costs: EditCosts = EditCosts()
) -> tuple[int, str, list[tuple[str, str]]]:
    """Return the cost, audit string and messages of the cheapest repair, bounded by the cost of deleting every turn."""
    faults = find_turn_faults(rows)
    best = (costs.delete * len(rows), "D" * len(rows), [])

    def search(index: int, cost: int, audit: str, messages: list) -> None:
        nonlocal best
        role_sequence = "".join(role[:1] or "?" for role, _ in messages)
        if cost > best[0] or not VALID_ROLE_PREFIX.fullmatch(role_sequence):
            return
        if index == len(rows) and VALID_ROLE_SEQUENCE.fullmatch(role_sequence):
            best = min(best, (cost, audit, messages))
        if index < len(rows):
            penalty = costs.truncated * (faults[index] == "truncated")
            if faults[index] not in ("blank", "duplicate"):
                search(index + 1, cost + penalty, audit + "K", [*messages, rows[index]])
                for role in ("user", "assistant"):
                    search(
                        index + 1,
                        cost + penalty + costs.rerole,
                        audit + "R",
                        [*messages, (role, rows[index][1])],
                    )
            search(index + 1, cost + costs.delete, audit + "D", messages)
        for role in ("user", "assistant"):
            search(index, cost + costs.insert, audit + "I", [*messages, (role, "")])

    search(0, 0, "", [])
    return best


def expected_summaries(
    turns: list[tuple], costs: EditCosts = EditCosts()
) -> dict[int | None, tuple]:
    """Compute the expected ``summarise_repairs`` output for ``(conv_id, turn, role, text)`` rows."""
    conversations, summaries = defaultdict(list), {}
    for conv_id, turn, role, text in turns:
        conversations[conv_id].append((turn is not None, turn, role or "", text or ""))
    for conv_id, conv_turns in conversations.items():
        rows = [(role, text) for *_, role, text in sorted(conv_turns)]
        turn_numbers = {turn for has_number, turn, *_ in conv_turns if has_number}
        gaps = (
            max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
            if turn_numbers
            else 0
        )
        fault_counts = [
            find_turn_faults(rows).count(fault)
            for fault in ("blank", "duplicate", "truncated")
        ]
        invalid_transitions = sum(
            prev[0][:1] + curr[0][:1] not in ("su", "ua", "au")
            for prev, curr in pairwise(rows)
        )
        cost, audit, messages = find_optimal_repair(rows, costs)
        digest = hashlib.sha256("\n".join(map(":".join, messages)).encode()).hexdigest()
        summaries[conv_id] = (
            gaps,
            *fault_counts,
            invalid_transitions,
            cost,
            audit,
            digest,
        )
    return summaries
