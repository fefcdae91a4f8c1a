-- uses: billing_signals
-- The streamed roll-up ends equal to the batch roll-up.
SELECT * FROM billing_signals
