"""Reports and audits on the warehouse tables, implemented as DataFrame transformations."""
