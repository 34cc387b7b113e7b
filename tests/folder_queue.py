"""A fake message broker that stores each message as a file and retains it until acknowledged."""

from __future__ import annotations

from contextlib import suppress
from itertools import islice
from pathlib import Path

from lakepost.session import register_module_by_value

register_module_by_value(__name__)


class FolderQueue:
    """A file-backed queue. The file suffix is the message state: ``ready``, ``leased`` or ``done``."""

    def __init__(self, folder: str):
        self.folder = Path(folder)

    def receive(self, queue, limit):
        return islice(self._lease(queue), limit)

    def acknowledge(self, queue, receipts):
        for receipt in receipts:
            for file in list((self.folder / queue).glob(f"{receipt}.*")):
                file.rename(file.with_suffix(".done"))

    def send(self, messages):
        for message in messages:
            queue_dir = self.folder / message["destination"]
            queue_dir.mkdir(parents=True, exist_ok=True)
            (queue_dir / f"{message['message_id']}.ready").write_text(
                message["payload"]
            )

    def close(self):
        pass

    def expire_leases(self) -> None:
        for file in list(self.folder.rglob("*.leased")):
            file.rename(file.with_suffix(".ready"))

    def payloads(self, queue: str, state: str) -> list[str]:
        return sorted(
            file.read_text() for file in (self.folder / queue).glob(f"*.{state}")
        )

    def _lease(self, queue):
        for file in sorted((self.folder / queue).glob("*.ready")):
            with suppress(FileNotFoundError):
                payload = file.rename(file.with_suffix(".leased")).read_text()
                yield {
                    "message_id": file.stem,
                    "receipt": file.stem,
                    "payload": payload,
                }
