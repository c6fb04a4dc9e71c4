"""Entity resolution: match related customers, products and transactions across different keys."""
