"""Policy values: which sites, roles and permissions a freeze touches, and the tool layout specs.

The defaults below are the platform's standard read-only policy and report layout.  They are
plain Python values, so a caller passes its own lists the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

# Site types a batch freeze makes read-only.
DEFAULT_SITE_TYPES: tuple[str, ...] = ("specialized_projects", "project", "course")

# Roles whose write grants a freeze revokes (names compare exactly, case and blanks included).
DEFAULT_ROLES: tuple[str, ...] = (
    "Member", "Observer", "Organizer", "Owner", "Affiliate", "Assistant",
    "Instructor", "Librarian", "Student", "access", "maintain",
)

# Write permissions a freeze revokes.
DEFAULT_FUNCTIONS: tuple[str, ...] = (
    "annc.delete.any", "annc.delete.own", "annc.new", "annc.revise.any", "annc.revise.own",
    "calendar.delete.any", "calendar.delete.own", "calendar.import", "calendar.new",
    "calendar.revise.any", "calendar.revise.own",
    "chat.delete.any", "chat.delete.channel", "chat.delete.own", "chat.new", "chat.new.channel",
    "content.delete.any", "content.delete.own", "content.hidden", "content.new",
    "content.revise.any", "content.revise.own", "content.all.groups",
    "dropbox.maintain", "mail.delete.any", "mail.new",
    "realm.del", "realm.upd", "realm.upd.own",
    "site.upd", "site.upd.site.mbrshp", "site.upd.grp.mbrshp",
)

# Action names written to the action log.
READ_ONLY_UPDATE = "READ_ONLY_UPDATE"
READ_ONLY_RESTORE = "READ_ONLY_RESTORE"
DELETE_MEMBERS = "DELETE_MEMBERS"
UNDELETE_MEMBERS = "UNDELETE_MEMBERS"

# Name of the permission table; snapshots are named after it plus a UTC date suffix.
PERMISSION_TABLE = "realm_rl_fn"

# Site types covered by the inventory report.
INVENTORY_SITE_TYPES: tuple[str, ...] = ("project", "specialized_projects")

# The inventory report's tool columns, in report order: column name, tool registration.
TOOL_COLUMNS: tuple[tuple[str, str], ...] = (
    ("Resources", "sakai.resources"),
    ("Announcements", "sakai.announcements"),
    ("Messages", "sakai.messages"),
    ("WebContent", "sakai.iframe"),
    ("DropBox", "sakai.dropbox"),
    ("Mail", "sakai.mail"),
    ("Dashboard", "sakai.dashboard"),
    ("Schedule", "sakai.schedule"),
    ("Syllabus", "sakai.syllabus"),
    ("Assignments", "sakai.assignment"),
    ("News", "sakai.news"),
    ("LTITool", "sakai.basiclti"),
    ("LessonBuilder", "sakai.lessonbuildertool"),
    ("TestCenter", "sakai.mneme"),
    ("Wiki", "sakai.rwiki"),
    ("Gradebook", "sakai.gradebook"),
    ("Forums", "sakai.forums"),
    ("Chat", "sakai.chat"),
    ("Poll", "sakai.poll"),
    ("iTunesU", "sakai.iTunesU"),
    ("Modules", "sakai.melete"),
    ("PodCast", "sakai.podcasts"),
    ("GradTool", "local.dissertation"),
    ("SignUp", "sakai.signup"),
    ("Portfolio", "osp"),
    ("Evaluation", "sakai.rsf.evaluation"),
)

# The teaching-evaluation tool and the site types used when reclassifying single-tool sites.
EVALUATION_REGISTRATION = "sakai.rsf.evaluation"
PROJECT_TYPE = "project"
EVALUATION_TYPE = "evaluation"
WORKSPACE_TYPE = "myworkspace"

# Load-test trimming keeps this many project memberships per user.
LOAD_TEST_KEEP = 12

# Batch size of list-mode runs: site ids per statement in production.
LIST_BATCH_SIZE = 100

# Migration tool: page and tool title and tool registration.
MIGRATION_TITLE = "Project Site Migration"
MIGRATION_REGISTRATION = "sakai.iframe"


@dataclass(frozen=True)
class FreezePolicy:
    """Which site types, role names and permission names a freeze covers."""

    site_types: tuple[str, ...] = DEFAULT_SITE_TYPES
    roles: tuple[str, ...] = DEFAULT_ROLES
    functions: tuple[str, ...] = DEFAULT_FUNCTIONS


@dataclass(frozen=True)
class ToolSpec:
    """A web-content tool rolled out to personal workspaces.

    ``title`` names both the page and the tool, ``position`` is the page's 1-based place in
    the site's page list, and ``url`` is the ``source`` property the tool shows.
    """

    url: str
    title: str = MIGRATION_TITLE
    registration: str = MIGRATION_REGISTRATION
    position: int = 2
    property_name: str = "source"
    page_layout: int = 0
    page_popup: int = 0
    tool_order: int = 0
    tool_layout_hints: str = "0"
