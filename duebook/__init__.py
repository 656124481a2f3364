"""Repayment monitoring and collection incentives for lease-to-own contracts, built on PySpark."""

from duebook.period import ReportPeriod

__all__ = ["ReportPeriod"]
