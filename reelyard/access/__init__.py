"""Audits of the privilege statements in the change log. Reporting only; nothing is enforced."""
