"""Distributed operators shared by the reports, cohort tests and segmentation."""
