-- uses: mailbox_zones, listed_mailboxes
SELECT * FROM mailbox_zones JOIN listed_mailboxes USING (user_email)
