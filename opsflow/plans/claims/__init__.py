"""Claims pipeline from intake to the warehouse: loading, cleaning, validation and serving."""
