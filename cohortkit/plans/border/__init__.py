"""Identify people who cross the border with military groups, a possible indicator of deployment."""
