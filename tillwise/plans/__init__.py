"""Multi-step pipelines that turn a JSON delivery into warehouse tables and reports."""
