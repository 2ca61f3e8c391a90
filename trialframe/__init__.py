"""trialframe: Spark jobs for a registry of clinical studies.

Landed API pages are validated and loaded into an append-only raw snapshot
table; the newest snapshot of each study is cleaned into typed tables, and
analytic, quality and history queries run over them. Every job is a
DataFrame -> DataFrame function so Catalyst plans the whole chain.
"""

from trialframe.session import prepare

__all__ = ["prepare"]
