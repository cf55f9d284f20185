"""Sequential reference implementation of the chat service, used to verify the set-based jobs."""

from __future__ import annotations

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field


@dataclass
class SimulationResult:
    chats: dict = field(default_factory=dict)
    feeds: dict = field(default_factory=lambda: defaultdict(list))
    rejected: list = field(default_factory=list)

    def chat_rows(self) -> list[tuple]:
        return [(*key, *state) for key, state in self.chats.items()]

    def feed_rows(self) -> list[tuple]:
        """Return feed events as (user_id, position, record_id, action, message_id) tuples."""
        return [
            (user_id, position, *event)
            for user_id, events in self.feeds.items()
            for position, event in enumerate(events, 1)
        ]


def _parse_content(body: str | None) -> dict:
    try:
        return dict(json.loads(body)["content"].items())
    except (TypeError, ValueError, KeyError, AttributeError):
        return {}


def _parse_principal_id(value: object) -> int | None:
    return int(value) if re.fullmatch(r"[+-]?\d+", str(value)) else None


def simulate_sequentially(
    records: list[dict], principals: list[dict], messages: list[dict], chats: list[dict]
) -> SimulationResult:
    principal_types = {
        row["principal_id"]: row["principal_type"]
        for row in principals
        if row["principal_id"]
    }
    message_id_by_uuid = {
        row["uuid"]: row["message_id"]
        for row in sorted(messages, key=lambda row: -row["message_id"])
    }
    last_id = max((row["message_id"] for row in messages), default=0)
    result = SimulationResult(
        {
            (row["source_id"], row["target_id"]): (row["status"], row["unread"])
            for row in chats
        }
    )

    requests = {
        row["record_id"]: row["body"]
        for row in records
        if row["topic"] == "messages/add"
    }
    for record_id, body in sorted(requests.items()):
        content = _parse_content(body)
        sender, target, uuid = (
            _parse_principal_id(content.get("sourceId")),
            _parse_principal_id(content.get("targetId")),
            content.get("uuid"),
        )
        if principal_types.get(sender) in (None, 7) or principal_types.get(
            target
        ) not in (1, 2, 7, 11, 13):
            result.rejected.append(record_id)
            continue
        is_new = uuid is None or uuid not in message_id_by_uuid
        if is_new:
            message_id_by_uuid[uuid] = last_id = last_id + 1
        result.feeds[sender].append(
            (record_id, "messages/ack", message_id_by_uuid[uuid])
        )
        if not is_new:
            continue

        is_group_message = principal_types[target] in (1, 11)
        if is_group_message:
            members = [
                owner
                for (owner, peer), (status, _) in result.chats.items()
                if peer == target and status != 3
            ]
            deliveries = [
                (owner, target, owner != sender)
                for owner in members
                if sender in members
            ]
        else:
            deliveries = [(target, sender, True)] * (principal_types[target] != 7) + [
                (sender, target, False)
            ]
        for owner, peer, is_unread in deliveries:
            status, unread = result.chats.get((owner, peer), (3, 0))
            if status == 3:
                result.feeds[owner].append((record_id, "chats/add", last_id))
            elif status == 1 and is_group_message and owner == sender:
                result.feeds[owner].append((record_id, "chats/update", last_id))
            result.chats[owner, peer] = (0, (0 if status == 3 else unread) + is_unread)
            result.feeds[owner].append((record_id, "messages/add", last_id))
    result.feeds.pop(0, None)
    return result
