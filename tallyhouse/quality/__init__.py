"""Data quality audits of the source documents, warehouse tables and marts."""
