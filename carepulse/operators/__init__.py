"""DataFrame operators: staging, data-quality audits and business reports."""
