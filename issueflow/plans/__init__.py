"""End-to-end plans: the export job, multi-project exports, resumes and reports."""
