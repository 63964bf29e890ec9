"""DataFrame operators: normalisation, warehouse tables, insights, reports."""
