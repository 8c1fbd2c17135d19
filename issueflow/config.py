"""Export parameters.

One frozen object carries every tunable value of an export, so a job can be
rerun with exactly the same settings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

# Prefix of the tracker's built-in custom field types.
SYSTEM_TYPE_PREFIX = "org.tracker.plugin.system.customfieldtypes:"

# The custom field types whose values are exported (21 types), in catalog order.
DEFAULT_ALLOWED_TYPES: tuple[str, ...] = tuple(
    SYSTEM_TYPE_PREFIX + name
    for name in (
        "textfield",
        "textarea",
        "datepicker",
        "datetime",
        "float",
        "select",
        "radiobuttons",
        "project",
        "multiversion",
        "version",
        "userpicker",
        "url",
        "multiselect",
        "multicheckboxes",
        "multiuserpicker",
        "multigrouppicker",
        "grouppicker",
        "cascadingselect",
        "readonlyfield",
        "labels",
    )
) + ("org.tracker.agile:gh-sprint",)

# Groups whose members keep their identity in the export.
DEFAULT_EXEMPT_GROUPS: tuple[str, ...] = ("tracker-administrators",)

# Identity written for every user that is not kept.
DEFAULT_PLACEHOLDER = "anonymous"

# Byte budget of the issues of one batch file: 7 MiB.
DEFAULT_MAX_BYTES = 7 * 1024 * 1024

# File names are {prefix}_{project}_batch_{n}.json.
DEFAULT_PREFIX = "tracker_export"

MODES = ("cloud", "datacenter")
LINK_MODES = ("all", "once")


@dataclass(frozen=True)
class ExportConfig:
    """Parameters of one export run.

    mode            'cloud' keys users by accountId, 'datacenter' by name and
                    translates kept users' emails to target accounts.
    placeholder     identity for anonymised users.
    exempt_groups   exact group names whose members are kept.
    allowed_types   custom field types that are exported.
    max_bytes       budget of the issues in one batch file.
    links           'all' repeats every link in every batch, 'once' writes a
                    link only in the batch holding its larger id.
    prefix          file name prefix.
    pack_chunk      ids per chunk when packing batches in parallel.
    broadcast_rows  largest lookup table (rows) that is broadcast; at the
                    default a resolved-user table stays near 40 MB.
    max_hops        optional bound on link-closure rounds; reaching it raises.
    """

    mode: str = "cloud"
    placeholder: str = DEFAULT_PLACEHOLDER
    exempt_groups: tuple[str, ...] = DEFAULT_EXEMPT_GROUPS
    allowed_types: tuple[str, ...] = DEFAULT_ALLOWED_TYPES
    max_bytes: int = DEFAULT_MAX_BYTES
    links: str = "all"
    prefix: str = DEFAULT_PREFIX
    pack_chunk: int = 1 << 20
    broadcast_rows: int = 250_000
    max_hops: int | None = None

    def __post_init__(self) -> None:
        if self.mode not in MODES:
            raise ValueError(f"mode must be one of {MODES}, not {self.mode!r}")
        if self.links not in LINK_MODES:
            raise ValueError(f"links must be one of {LINK_MODES}, not {self.links!r}")
        if self.max_bytes <= 0:
            raise ValueError("max_bytes must be positive")
        if self.pack_chunk <= 0:
            raise ValueError("pack_chunk must be positive")
        object.__setattr__(self, "exempt_groups", tuple(self.exempt_groups))
        object.__setattr__(self, "allowed_types", tuple(self.allowed_types))

    def with_(self, **changes) -> "ExportConfig":
        return replace(self, **changes)

    @property
    def user_key_member(self) -> str:
        return "accountId" if self.mode == "cloud" else "name"
