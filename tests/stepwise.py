"""Pure-Python reference that executes statements sequentially to verify the set-based edits."""

from collections import Counter

from tests.support import NOON, as_dicts

_EDIT_KINDS = ("add_movie", "set_status", "purge_title", "delete_comment", "add_genre")
_STATUSES = (None, "available", "archived")


def committed_edits(change_log: list[dict]) -> list[dict]:
    """Return committed edits in transaction commit order, excluding rolled-back edits."""
    committed = []
    closed_txns = {None}
    pending_by_txn = {}
    savepoints = {}
    for row in sorted(change_log, key=lambda row: row["change_id"]):
        txn_id, kind = row["txn_id"], row["kind"]
        if txn_id in closed_txns:
            continue
        edits = pending_by_txn.setdefault(txn_id, [])
        if kind in _EDIT_KINDS:
            edits.append(row)
        elif kind == "savepoint" and row["tag"] is not None:
            savepoints[txn_id, row["tag"]] = row["change_id"]
        elif kind == "rollback_to" and (txn_id, row["tag"]) in savepoints:
            edits[:] = [
                edit
                for edit in edits
                if edit["change_id"] < savepoints[txn_id, row["tag"]]
            ]
        elif kind == "commit":
            committed += edits
            closed_txns.add(txn_id)
    return committed


class Database:
    """In-memory database that stores tables as lists of dicts.

    Each statement method returns its outcome. The current timestamp is fixed at `NOON`.
    """

    def __init__(self, tables: dict[str, list[dict]]):
        self.tables = {
            name: [dict(row) for row in rows] for name, rows in tables.items()
        }
        self.last_ids = Counter(
            {
                column: max(self.values(name, column), default=0)
                for name, column in [
                    ("movies", "movie_id"),
                    ("people", "person_id"),
                    ("genres", "genre_id"),
                ]
            }
        )

    def values(self, name: str, column: str, **filters) -> set:
        rows = self.tables[name]
        return {
            row[column] for row in rows if all(row[c] == v for c, v in filters.items())
        }

    def remove(self, name: str, column: str, values: set) -> None:
        self.tables[name] = [
            row for row in self.tables[name] if row[column] not in values
        ]

    def add(self, name: str, *values) -> None:
        self.tables[name] += as_dicts(name, [values])

    def new_id(self, column: str) -> int:
        self.last_ids[column] += 1
        return self.last_ids[column]

    def add_genre(self, row: dict) -> str:
        if row["tag"] is None or len(row["tag"]) > 40:
            return "invalid"
        if row["tag"] in self.values("genres", "name"):
            return "duplicate"
        self.add("genres", self.new_id("genre_id"), row["tag"])
        return "applied"

    def add_movie(self, row: dict) -> str:
        imdb_id = row["imdb_id"]
        title = row["title"]
        actor = row["person_name"]
        if None in (imdb_id, title) or row["status"] not in _STATUSES:
            return "invalid"
        if len(imdb_id) > 12 or len(title) > 300 or len(actor or "") > 120:
            return "invalid"
        if not (row["genre_ref"] or "").strip(" +").isdigit():
            return "bad_number"
        if int(row["genre_ref"]) not in self.values("genres", "genre_id"):
            return "missing_genre"
        if imdb_id in self.values("movies", "imdb_id") | self.values(
            "people", "imdb_id"
        ):
            return "duplicate"
        movie_id = self.new_id("movie_id")
        status = row["status"] or "available"
        self.add("movies", movie_id, imdb_id, title, None, None, "HD", status, NOON)
        self.add("movie_genres", movie_id, int(row["genre_ref"]))
        if actor is not None:
            person_id = self.new_id("person_id")
            self.add("people", person_id, imdb_id, actor, None)
            self.add("movie_cast", movie_id, person_id, "actor")
        return "applied"

    def set_status(self, row: dict) -> str:
        if row["status"] not in _STATUSES:
            return "invalid"
        for movie in self.tables["movies"]:
            if row["title"] is not None and movie["title"] == row["title"]:
                movie["status"] = row["status"]
        return "applied"

    def purge_title(self, row: dict, only_ask: bool = False) -> str:
        movie_ids = self.values("movies", "movie_id", imdb_id=row["imdb_id"])
        person_ids = self.values("people", "person_id", imdb_id=row["imdb_id"])
        if row["imdb_id"] is None or not (movie_ids or person_ids):
            return "not_found"
        activity_tables = ("ratings", "movie_comments", "watch_history")
        if any(movie_ids & self.values(name, "movie_id") for name in activity_tables):
            return "blocked"
        if any(
            self.values("movie_cast", "movie_id", person_id=person_id) - movie_ids
            for person_id in person_ids
        ):
            return "blocked"
        if not only_ask:
            for name in ("movies", "movie_genres", "movie_cast"):
                self.remove(name, "movie_id", movie_ids)
            self.remove("people", "person_id", person_ids)
        return "applied"

    def delete_comment(self, row: dict) -> str:
        if row["comment_id"] not in self.values("movie_comments", "comment_id"):
            return "not_found"
        if row["comment_id"] in self.values("movie_comments", "parent_comment_id"):
            return "blocked"
        self.remove("movie_comments", "comment_id", {row["comment_id"]})
        return "applied"

    def replay(self, change_log: list[dict]) -> list[tuple]:
        """Execute the committed statements in commit order and return their outcomes."""
        return [
            (r["change_id"], r["kind"], getattr(self, r["kind"])(r))
            for r in committed_edits(change_log)
        ]

    def run_script(self, change_log: list[dict]) -> None:
        """Execute the committed statements in five batches, one per statement kind."""
        edits = sorted(committed_edits(change_log), key=lambda row: row["change_id"])
        edits_by_kind = {
            kind: [row for row in edits if row["kind"] == kind] for kind in _EDIT_KINDS
        }
        purges = edits_by_kind["purge_title"]
        allowed_purges = [
            row for row in purges if self.purge_title(row, only_ask=True) == "applied"
        ]
        for row in (
            allowed_purges
            + edits_by_kind["add_movie"]
            + edits_by_kind["set_status"]
            + edits_by_kind["add_genre"]
        ):
            getattr(self, row["kind"])(row)
        ids_to_delete = {row["comment_id"] for row in edits_by_kind["delete_comment"]}
        for _ in self.tables["movie_comments"]:
            retained_comments = [
                c
                for c in self.tables["movie_comments"]
                if c["comment_id"] not in ids_to_delete
            ]
            ids_to_delete -= {
                comment["parent_comment_id"] for comment in retained_comments
            }
        self.remove("movie_comments", "comment_id", ids_to_delete)
