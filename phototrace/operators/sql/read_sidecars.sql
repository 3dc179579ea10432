-- Sidecars decoded as UTF-8; invalid ones give NULL text.
SELECT key, try(decode(content)) AS text, try(decode(content)) IS NOT NULL AS valid FROM sidecars
